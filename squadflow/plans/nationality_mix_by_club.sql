-- Players of each nationality per real club, share of the squad and dense rank in the club.
WITH counts AS (
    SELECT club, nationality, count(*) AS players
    FROM roster_raw WHERE club IS NOT NULL AND club <> 'Null'
    GROUP BY club, nationality
)
SELECT club, nationality, players,
       players / sum(players) OVER (PARTITION BY club) AS share,
       CAST(dense_rank() OVER (PARTITION BY club ORDER BY players DESC) AS INTEGER) AS nation_rank
FROM counts

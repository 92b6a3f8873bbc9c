-- Mean overall per real club with its dense rank (NULL means last).
WITH clubs AS (
    SELECT club, count(*) AS players, avg(overall) AS mean_overall
    FROM roster_raw WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
)
SELECT club, players, mean_overall,
       CAST(dense_rank() OVER (ORDER BY mean_overall DESC NULLS LAST) AS INTEGER) AS overall_rank
FROM clubs

-- The leading clubs of the left-footed midfielder cohort as one sorted text.
WITH cohort AS (
    SELECT club, count(*) AS players
    FROM roster_raw
    WHERE position IN ('RWM', 'RM', 'RCM', 'CM', 'CAM', 'CDM', 'LCM', 'LM', 'LWM')
      AND preferred_foot = 'Left'
      AND age < 30
      AND club IS NOT NULL AND club <> 'Null'
    GROUP BY club
),
leaders AS (
    SELECT club, players FROM cohort WHERE players = (SELECT max(players) FROM cohort)
)
SELECT string_agg(club, ', ' ORDER BY club) AS clubs, max(players) AS players
FROM leaders
HAVING count(*) > 0

-- Every club's count of left-footed midfielders under 30, with its dense rank.
WITH cohort AS (
    SELECT club, count(*) AS players
    FROM roster_raw
    WHERE position IN ('RWM', 'RM', 'RCM', 'CM', 'CAM', 'CDM', 'LCM', 'LM', 'LWM')
      AND preferred_foot = 'Left'
      AND age < 30
      AND club IS NOT NULL AND club <> 'Null'
    GROUP BY club
)
SELECT club, players, CAST(dense_rank() OVER (ORDER BY players DESC) AS INTEGER) AS cohort_rank
FROM cohort

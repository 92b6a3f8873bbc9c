-- Mean height (cm) and weight (kg) of the distinct players of each position.
WITH players AS (
    SELECT DISTINCT id, position, height, weight FROM roster_raw WHERE position IS NOT NULL
)
SELECT position, count(*) AS players,
       avg(CASE WHEN regexp_full_match(height, '[0-9]+''[0-9]+')
                THEN (CAST(split_part(height, '''', 1) AS BIGINT) * 12 + CAST(split_part(height, '''', 2) AS BIGINT)) * 2.54 END)
           AS mean_height_cm,
       avg(CASE WHEN regexp_full_match(weight, '[0-9]+lbs')
                THEN CAST(regexp_extract(weight, '^([0-9]+)', 1) AS BIGINT) * 0.45359237 END) AS mean_weight_kg
FROM players
GROUP BY position

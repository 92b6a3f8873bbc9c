-- Lines, mean and largest wage (thousands) by position and five-year age band.
WITH curated AS (
    SELECT position, age, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage FROM roster_raw WHERE position IS NOT NULL AND age IS NOT NULL
)
SELECT position, CAST(floor(age / 5) * 5 AS INTEGER) AS age_band, count(*) AS players,
       avg(wage) AS mean_wage, max(wage) AS max_wage
FROM curated
GROUP BY ALL

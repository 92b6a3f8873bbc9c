-- The curated roster: every line, with value and wage as amounts in thousands.
SELECT * REPLACE (CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage)
FROM roster_raw

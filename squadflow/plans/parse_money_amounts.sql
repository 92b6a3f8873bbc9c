-- Value, wage and release clause of each distinct player in thousands.
WITH players AS (SELECT DISTINCT id, value, wage, release_clause FROM roster_raw)
SELECT id, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value_k, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage_k, CAST(TRY_CAST(NULLIF(regexp_extract(release_clause, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN release_clause LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS release_clause_k
FROM players

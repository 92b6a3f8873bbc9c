-- All players by rating, then value (thousands), then id, missing figures last.
WITH players AS (SELECT DISTINCT id, name, club, overall, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value_k FROM roster_raw)
SELECT row_number() OVER (ORDER BY overall DESC NULLS LAST, value_k DESC NULLS LAST, id) AS place, *
FROM players
ORDER BY place

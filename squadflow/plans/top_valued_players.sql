-- The ten most valuable distinct players (value in thousands), ties to the smaller id.
WITH players AS (
    SELECT DISTINCT id, name, club, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value_k FROM roster_raw
)
SELECT CAST(row_number() OVER (ORDER BY value_k DESC, id ASC) AS INTEGER) AS position, id, name, club, value_k
FROM players
WHERE value_k IS NOT NULL
QUALIFY position <= 10

-- Players with a well-written value whom no one in the same position beats on rating and price.
WITH players AS (
    SELECT DISTINCT id, name, club, position, overall, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value_k
    FROM roster_raw
    WHERE position IS NOT NULL AND overall IS NOT NULL AND regexp_full_match(value, '€[0-9]+(\.[0-9]+)?[KM]')
)
SELECT * FROM players AS p
WHERE NOT EXISTS (
    SELECT 1 FROM players AS q
    WHERE q.position = p.position AND q.overall >= p.overall AND q.value_k <= p.value_k
      AND (q.overall > p.overall OR q.value_k < p.value_k)
)

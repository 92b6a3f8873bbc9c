-- Total release clauses per real club next to squad value (thousands).
WITH curated AS (
    SELECT club, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value, CAST(TRY_CAST(NULLIF(regexp_extract(release_clause, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN release_clause LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS clause FROM roster_raw
    WHERE club IS NOT NULL AND club <> 'Null'
)
SELECT club, CAST(sum(CAST(clause AS DECIMAL(30, 9))) AS DOUBLE) AS clause_total, CAST(sum(CAST(value AS DECIMAL(30, 9))) AS DOUBLE) AS value_total,
       count(*) FILTER (WHERE clause IS NULL) AS without_clause
FROM curated
GROUP BY club

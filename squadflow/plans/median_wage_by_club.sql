-- Exact median wage (thousands) of every real club and the count of known wages.
WITH curated AS (
    SELECT club, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage FROM roster_raw WHERE club IS NOT NULL AND club <> 'Null'
)
SELECT club, median(wage) AS median_wage, count(wage) AS rated
FROM curated
GROUP BY club

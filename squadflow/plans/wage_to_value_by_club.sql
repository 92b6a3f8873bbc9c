-- Wage bill over squad value per real club, over lines with both amounts known.
WITH curated AS (
    SELECT club, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage FROM roster_raw
    WHERE club IS NOT NULL AND club <> 'Null'
),
clubs AS (
    SELECT club,
           count(*) FILTER (WHERE value IS NOT NULL AND wage IS NOT NULL) AS priced,
           CAST(sum(CAST(value AS DECIMAL(30, 9))) FILTER (WHERE value IS NOT NULL AND wage IS NOT NULL) AS DOUBLE) AS value_total,
           CAST(sum(CAST(wage AS DECIMAL(30, 9))) FILTER (WHERE value IS NOT NULL AND wage IS NOT NULL) AS DOUBLE) AS wage_total
    FROM curated GROUP BY club
),
ratios AS (
    SELECT *, CASE WHEN value_total <> 0 THEN wage_total / value_total END AS ratio FROM clubs
)
SELECT club, priced, value_total, wage_total, ratio,
       CAST(dense_rank() OVER (ORDER BY ratio DESC NULLS LAST) AS INTEGER) AS ratio_rank
FROM ratios

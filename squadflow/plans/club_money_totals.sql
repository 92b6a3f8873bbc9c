-- Every club's squad value and wage bill in thousands, with dense ranks (NULL totals last).
WITH curated AS (
    SELECT club,
           CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value,
           CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage
    FROM roster_raw
),
money AS (
    SELECT club, count(*) AS players, CAST(sum(CAST(value AS DECIMAL(30, 9))) AS DOUBLE) AS value_total, CAST(sum(CAST(wage AS DECIMAL(30, 9))) AS DOUBLE) AS wage_total
    FROM curated WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
)
SELECT club, players, value_total, wage_total,
       CAST(dense_rank() OVER (ORDER BY value_total DESC NULLS LAST) AS INTEGER) AS value_rank,
       CAST(dense_rank() OVER (ORDER BY wage_total DESC NULLS LAST) AS INTEGER) AS wage_rank
FROM money

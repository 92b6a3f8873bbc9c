-- All positions by mean wage, highest first, numbered 1, 2, ...
WITH curated AS (
    SELECT position,
           CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage
    FROM roster_raw
),
wages AS (
    SELECT position, count(*) AS players, avg(wage) AS mean_wage
    FROM curated WHERE position IS NOT NULL GROUP BY position HAVING avg(wage) IS NOT NULL
)
SELECT CAST(row_number() OVER (ORDER BY mean_wage DESC, position ASC) AS INTEGER) AS place,
       position, players, mean_wage
FROM wages

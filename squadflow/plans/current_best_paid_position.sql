-- The position with the highest mean wage (thousands) on the roster after all change files.
WITH latest AS (
    SELECT * EXCLUDE (delta_date, updated_at) FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
current AS (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT DISTINCT * FROM roster_raw WHERE id NOT IN (SELECT id FROM latest)
),
wages AS (
    SELECT position,
           CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage
    FROM current WHERE position IS NOT NULL
)
SELECT position, avg(wage) AS mean_wage FROM wages GROUP BY position HAVING avg(wage) IS NOT NULL
ORDER BY mean_wage DESC, position ASC LIMIT 1

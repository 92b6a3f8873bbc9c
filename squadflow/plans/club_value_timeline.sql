-- Players and squad value (thousands) of every club on each day with a change file.
WITH days AS (SELECT DISTINCT delta_date AS day FROM roster_deltas),
newest AS (
    SELECT day, id, club, value
    FROM days JOIN roster_deltas ON timezone('UTC', updated_at) < day + INTERVAL 1 DAY
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY updated_at DESC) = 1
),
shown AS (
    SELECT * FROM newest
    UNION ALL
    SELECT day, id, club, value
    FROM days CROSS JOIN (SELECT DISTINCT id, club, value FROM roster_raw) AS base
    WHERE NOT EXISTS (SELECT 1 FROM newest WHERE newest.day = days.day AND newest.id = base.id)
)
SELECT day, club, count(*) AS players, CAST(sum(CAST(CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS DECIMAL(30, 9))) AS DOUBLE) AS value_total
FROM shown
WHERE club IS NOT NULL AND club <> 'Null'
GROUP BY day, club

-- Per real club: players and squad value (thousands) in the base file and after all change files.
WITH latest AS (
    SELECT id, club, value FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
base AS (SELECT DISTINCT id, club, value FROM roster_raw),
current AS (
    SELECT * FROM latest
    UNION ALL
    SELECT * FROM base WHERE id NOT IN (SELECT id FROM latest)
),
before AS (
    SELECT club, count(*) AS base_players, CAST(sum(CAST(CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS DECIMAL(30, 9))) AS DOUBLE) AS base_value_total
    FROM base WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
),
after AS (
    SELECT club, count(*) AS current_players, CAST(sum(CAST(CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS DECIMAL(30, 9))) AS DOUBLE) AS current_value_total
    FROM current WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
)
SELECT coalesce(b.club, a.club) AS club, b.base_players, a.current_players, b.base_value_total,
       a.current_value_total, coalesce(a.current_value_total, 0) - coalesce(b.base_value_total, 0) AS value_change
FROM before b FULL JOIN after a ON b.club = a.club

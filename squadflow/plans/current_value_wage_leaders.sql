-- Value and wage-bill leaders of the roster after all change files.
WITH latest AS (
    SELECT id, club, value, wage FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
current AS (
    SELECT * FROM latest
    UNION ALL
    SELECT DISTINCT id, club, value, wage FROM roster_raw WHERE id NOT IN (SELECT id FROM latest)
),
money AS (
    SELECT club, CAST(sum(CAST(CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS DECIMAL(30, 9))) AS DOUBLE) AS value_total, CAST(sum(CAST(CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS DECIMAL(30, 9))) AS DOUBLE) AS wage_total
    FROM current WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
),
v AS (SELECT club, value_total FROM money WHERE value_total IS NOT NULL ORDER BY value_total DESC, club LIMIT 1),
w AS (SELECT club, wage_total FROM money WHERE wage_total IS NOT NULL ORDER BY wage_total DESC, club LIMIT 1)
SELECT v.club AS value_club, v.value_total, w.club AS wage_club, w.wage_total, v.club = w.club AS same_club
FROM v FULL JOIN w ON TRUE

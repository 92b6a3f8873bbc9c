-- Highest squad value club, highest wage bill club (each ties to the smallest name), and whether they match.
WITH curated AS (
    SELECT club,
           CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS value,
           CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9))
                * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) AS wage
    FROM roster_raw
),
money AS (
    SELECT club, CAST(sum(CAST(value AS DECIMAL(30, 9))) AS DOUBLE) AS value_total, CAST(sum(CAST(wage AS DECIMAL(30, 9))) AS DOUBLE) AS wage_total
    FROM curated WHERE club IS NOT NULL AND club <> 'Null' GROUP BY club
),
v AS (SELECT club, value_total FROM money WHERE value_total IS NOT NULL ORDER BY value_total DESC, club LIMIT 1),
w AS (SELECT club, wage_total FROM money WHERE wage_total IS NOT NULL ORDER BY wage_total DESC, club LIMIT 1)
SELECT v.club AS value_club, v.value_total, w.club AS wage_club, w.wage_total, v.club = w.club AS same_club
FROM v FULL JOIN w ON TRUE

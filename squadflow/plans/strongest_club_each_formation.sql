-- For every formation, the club whose best selection has the highest mean overall.
WITH eligible AS (
    SELECT f.formation, r.club, f.slot, f.quota, r.overall
    FROM roster_raw r JOIN formations f ON r.position = f.position
    WHERE r.club IS NOT NULL AND r.club <> 'Null'
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY formation, club, slot ORDER BY overall DESC NULLS LAST) AS rnk
    FROM eligible
),
clubs AS (
    SELECT formation, club, count(*) AS selected, avg(overall) AS mean_overall
    FROM ranked WHERE rnk <= quota GROUP BY formation, club
)
SELECT formation, club, mean_overall, selected
FROM clubs
WHERE mean_overall IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY formation ORDER BY mean_overall DESC, club ASC) = 1

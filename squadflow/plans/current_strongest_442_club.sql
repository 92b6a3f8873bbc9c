-- The strongest 4-4-2 club of the roster after all change files (newest change per player wins).
WITH latest AS (
    SELECT id, club, position, overall FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
current AS (
    SELECT * FROM latest
    UNION ALL
    SELECT DISTINCT id, club, position, overall FROM roster_raw WHERE id NOT IN (SELECT id FROM latest)
),
rules AS (SELECT position, slot, quota FROM formations WHERE formation = '4-4-2'),
eligible AS (
    SELECT r.club, f.slot, f.quota, r.overall
    FROM current r JOIN rules f ON r.position = f.position
    WHERE r.club IS NOT NULL AND r.club <> 'Null'
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY club, slot ORDER BY overall DESC NULLS LAST) AS rnk FROM eligible
),
clubs AS (
    SELECT club, count(*) AS selected, avg(overall) AS mean_overall FROM ranked WHERE rnk <= quota GROUP BY club
)
SELECT club, mean_overall, selected FROM clubs WHERE mean_overall IS NOT NULL
ORDER BY mean_overall DESC, club ASC LIMIT 1

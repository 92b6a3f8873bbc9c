-- The lines each club would field in its best 4-4-2 line-up, ties admitted.
WITH rules AS (
    SELECT position, slot, quota FROM formations WHERE formation = '4-4-2'
),
ranked AS (
    SELECT r.id, r.club, f.slot, f.quota, r.overall,
           CAST(dense_rank() OVER (PARTITION BY r.club, f.slot ORDER BY r.overall DESC NULLS LAST) AS INTEGER) AS rank
    FROM roster_raw r JOIN rules f ON r.position = f.position
    WHERE r.club IS NOT NULL AND r.club <> 'Null'
)
SELECT id, club, slot, overall, rank FROM ranked WHERE rank <= quota

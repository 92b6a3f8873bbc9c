-- Every eligible line with its dense rank by overall within club and 4-4-2 slot.
WITH rules AS (
    SELECT position, slot, quota FROM formations WHERE formation = '4-4-2'
)
SELECT r.id, r.club, r.position, f.slot, r.overall,
       CAST(dense_rank() OVER (PARTITION BY r.club, f.slot ORDER BY r.overall DESC NULLS LAST) AS INTEGER) AS rank
FROM roster_raw r JOIN rules f ON r.position = f.position
WHERE r.club IS NOT NULL AND r.club <> 'Null'

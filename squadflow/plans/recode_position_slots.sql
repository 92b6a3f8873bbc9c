-- Each distinct player's 4-4-2 slot and quota, for positions of that formation.
WITH players AS (
    SELECT DISTINCT id, position FROM roster_raw
)
SELECT p.id, p.position, f.slot, f.quota
FROM players p JOIN formations f ON p.position = f.position
WHERE f.formation = '4-4-2'

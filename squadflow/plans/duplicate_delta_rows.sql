-- Changes (id, updated_at) delivered more than once, with their number of copies.
SELECT id, timezone('UTC', updated_at) AS updated_at, max(delta_date) AS delta_date, count(*) AS copies
FROM roster_deltas
GROUP BY id, updated_at
HAVING count(*) > 1

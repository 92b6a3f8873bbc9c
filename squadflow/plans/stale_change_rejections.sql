-- Changes older than a change of the same player delivered in an earlier file.
WITH d AS (
    SELECT DISTINCT id, timezone('UTC', updated_at) AS updated_at, delta_date FROM roster_deltas
),
judged AS (
    SELECT l.id, l.updated_at, l.delta_date,
           (SELECT max(o.updated_at) FROM d o WHERE o.id = l.id AND o.delta_date < l.delta_date) AS newest_before
    FROM d l
)
SELECT * FROM judged WHERE newest_before > updated_at

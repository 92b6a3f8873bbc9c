-- Distinct changes delivered in a file dated after their UTC change day, how late, and whether superseded.
WITH d AS (
    SELECT DISTINCT id, timezone('UTC', updated_at) AS updated_at, delta_date FROM roster_deltas
)
SELECT l.id, l.updated_at, l.delta_date, CAST(l.delta_date - CAST(l.updated_at AS DATE) AS INTEGER) AS days_late,
       EXISTS (SELECT 1 FROM d o WHERE o.id = l.id AND o.updated_at > l.updated_at AND o.delta_date <= l.delta_date)
           AS superseded
FROM d l
WHERE l.delta_date > CAST(l.updated_at AS DATE)

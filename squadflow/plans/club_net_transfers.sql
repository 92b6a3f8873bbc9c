-- Arrivals, departures and net change per real club over the change period.
WITH base AS (
    SELECT DISTINCT id, CAST(NULL AS TIMESTAMP) AS valid_from, 0 AS version_no, club FROM roster_raw
),
changes AS (
    SELECT DISTINCT id, timezone('UTC', updated_at) AS valid_from, club FROM roster_deltas
),
versions AS (
    SELECT * FROM base
    UNION ALL
    SELECT id, valid_from, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER), club FROM changes
),
moves AS (
    SELECT p.club AS from_club, n.club AS to_club
    FROM versions n JOIN versions p ON p.id = n.id AND p.version_no = n.version_no - 1
    WHERE p.club IS DISTINCT FROM n.club
),
ends AS (
    SELECT to_club AS club, 1 AS arr, 0 AS dep FROM moves
    UNION ALL
    SELECT from_club, 0, 1 FROM moves
)
SELECT club, CAST(sum(arr) AS BIGINT) AS arrivals, CAST(sum(dep) AS BIGINT) AS departures,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM ends
WHERE club IS NOT NULL AND club <> '' AND club <> 'Null'
GROUP BY club

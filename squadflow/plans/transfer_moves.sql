-- Club changes between consecutive versions of each player (NULL counts as a value).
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
)
SELECT n.id, p.club AS from_club, n.club AS to_club, n.valid_from AS moved_at
FROM versions n JOIN versions p ON p.id = n.id AND p.version_no = n.version_no - 1
WHERE p.club IS DISTINCT FROM n.club

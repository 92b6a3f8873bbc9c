-- Every version of each player: base row (version 0) then distinct changes in updated_at order.
WITH base AS (
    SELECT DISTINCT id, CAST(NULL AS TIMESTAMP) AS valid_from, 0 AS version_no, club, position, overall, value, wage
    FROM roster_raw
),
changes AS (
    SELECT DISTINCT id, timezone('UTC', updated_at) AS valid_from, club, position, overall, value, wage
    FROM roster_deltas
),
numbered AS (
    SELECT id, valid_from, CAST(row_number() OVER (PARTITION BY id ORDER BY valid_from) AS INTEGER) AS version_no,
           club, position, overall, value, wage
    FROM changes
),
versions AS (
    SELECT id, valid_from, version_no, club, position, overall, value, wage FROM base
    UNION ALL
    SELECT id, valid_from, version_no, club, position, overall, value, wage FROM numbered
)
SELECT v.id, CAST(v.version_no AS INTEGER) AS version_no, v.valid_from, n.valid_from AS valid_to,
       n.valid_from IS NULL AS is_current, v.club, v.position, v.overall, v.value, v.wage
FROM versions v LEFT JOIN versions n ON n.id = v.id AND n.version_no = v.version_no + 1

-- The roster after all change files: each player's newest change by updated_at, else the base row.
WITH base AS (
    SELECT DISTINCT * FROM roster_raw
),
latest AS (
    SELECT * FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT * EXCLUDE (updated_at, delta_date), timezone('UTC', updated_at) AS updated_at, delta_date
FROM (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT * FROM base WHERE id NOT IN (SELECT id FROM latest)
)

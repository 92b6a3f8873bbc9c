-- Players whose overall differs between the base file and the roster after all change files.
WITH base AS (SELECT DISTINCT id, overall FROM roster_raw),
latest AS (
    SELECT id, name, overall FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
SELECT b.id, l.name, b.overall AS base_overall, l.overall AS current_overall, l.overall - b.overall AS change
FROM base b JOIN latest l USING (id)
WHERE b.overall IS NOT NULL AND l.overall IS NOT NULL AND b.overall <> l.overall

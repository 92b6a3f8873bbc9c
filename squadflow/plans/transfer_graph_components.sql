-- Clubs grouped into components connected by moves between real clubs, labelled by the smallest name.
WITH RECURSIVE base AS (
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
links AS (
    SELECT from_club AS a, to_club AS b FROM moves
    WHERE from_club IS NOT NULL AND from_club NOT IN ('', 'Null') AND to_club IS NOT NULL AND to_club NOT IN ('', 'Null')
),
edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
),
reach(node, source) AS (
    SELECT a, a FROM edges
    UNION
    SELECT e.b, r.source FROM reach r JOIN edges e ON e.a = r.node
),
labels AS (
    SELECT node AS club, min(source) AS component FROM reach GROUP BY node
)
SELECT club, component, count(*) OVER (PARTITION BY component) AS size
FROM labels

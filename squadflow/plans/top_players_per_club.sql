-- The three best-rated distinct players of every real club, ties included.
WITH players AS (
    SELECT DISTINCT id, name, club, overall FROM roster_raw
    WHERE club IS NOT NULL AND club <> 'Null' AND overall IS NOT NULL
),
ranked AS (
    SELECT club, CAST(dense_rank() OVER (PARTITION BY club ORDER BY overall DESC) AS INTEGER) AS rank,
           id, name, overall
    FROM players
)
SELECT * FROM ranked WHERE rank <= 3

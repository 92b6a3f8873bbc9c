-- Normalised club names (trimmed, lower case) spelled more than one way in the raw file.
WITH spelled AS (
    SELECT lower(trim(club)) AS normalized, club, count(*) AS n
    FROM roster_raw WHERE club IS NOT NULL AND club <> ''
    GROUP BY ALL
)
SELECT normalized, count(*) AS spellings, sum(n) AS rows, arg_min(club, (-n, club)) AS main_spelling
FROM spelled
GROUP BY normalized
HAVING count(*) > 1

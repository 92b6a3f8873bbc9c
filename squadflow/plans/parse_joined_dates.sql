-- The joined text of each distinct player and the date it denotes.
WITH players AS (SELECT DISTINCT id, joined FROM roster_raw)
SELECT id, joined AS joined_text,
       CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, ?[0-9]{4}')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                        CAST(regexp_extract(joined, ', ?([0-9]{4})$', 1) AS INTEGER),
                        (strpos('JanFebMarAprMayJunJulAugSepOctNovDec', left(joined, 3)) + 2) // 3,
                        CAST(regexp_extract(joined, '^... ([0-9]{1,2}),', 1) AS INTEGER)) AS DATE)
           END AS joined
FROM players

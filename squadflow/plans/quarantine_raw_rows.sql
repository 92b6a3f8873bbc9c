-- Distinct players whose value, wage or joined text is present but unreadable.
WITH players AS (SELECT DISTINCT id, value, wage, joined FROM roster_raw),
checks AS (
    SELECT id, 'value' AS reason, value AS raw_text, CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) IS NULL AS bad FROM players WHERE value IS NOT NULL
    UNION ALL
    SELECT id, 'wage', wage, CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) AS DOUBLE) IS NULL FROM players WHERE wage IS NOT NULL
    UNION ALL
    SELECT id, 'joined', joined, (CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, ?[0-9]{4}')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                        CAST(regexp_extract(joined, ', ?([0-9]{4})$', 1) AS INTEGER),
                        (strpos('JanFebMarAprMayJunJulAugSepOctNovDec', left(joined, 3)) + 2) // 3,
                        CAST(regexp_extract(joined, '^... ([0-9]{1,2}),', 1) AS INTEGER)) AS DATE)
           END) IS NULL FROM players WHERE joined IS NOT NULL
)
SELECT id, reason, raw_text FROM checks WHERE bad

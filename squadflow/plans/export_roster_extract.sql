-- The nine-column extract of every line: money in currency units, joined as a date.
SELECT overall AS "Overall Rating", position AS "Position", nationality AS "Country", name AS "Name",
       club AS "Club Name", CAST(TRY_CAST(NULLIF(regexp_extract(wage, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN wage LIKE '%M' THEN 1000 ELSE 1 END) * 1000 AS DOUBLE) AS "Wage", CAST(TRY_CAST(NULLIF(regexp_extract(value, '\d+(\.\d+)?', 0), '') AS DECIMAL(27, 9)) * (CASE WHEN value LIKE '%M' THEN 1000 ELSE 1 END) * 1000 AS DOUBLE) AS "Value",
       CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, ?[0-9]{4}')
            THEN TRY_CAST(printf('%04d-%02d-%02d',
                    CAST(regexp_extract(joined, ', ?([0-9]{4})$', 1) AS INTEGER),
                    (strpos('JanFebMarAprMayJunJulAugSepOctNovDec', left(joined, 3)) + 2) // 3,
                    CAST(regexp_extract(joined, '^... ([0-9]{1,2}),', 1) AS INTEGER)) AS DATE)
       END AS "Joined",
       age AS "Age"
FROM roster_raw

-- Lines and mean overall per real club by the year the player joined ('Mon d, yyyy' text).
WITH parsed AS (
    SELECT club, overall,
           CASE WHEN regexp_full_match(joined, '(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, ?[0-9]{4}')
                THEN TRY_CAST(printf('%04d-%02d-%02d',
                        CAST(regexp_extract(joined, ', ?([0-9]{4})$', 1) AS INTEGER),
                        (strpos('JanFebMarAprMayJunJulAugSepOctNovDec', left(joined, 3)) + 2) // 3,
                        CAST(regexp_extract(joined, '^... ([0-9]{1,2}),', 1) AS INTEGER)) AS DATE)
           END AS joined_date
    FROM roster_raw
    WHERE club IS NOT NULL AND club <> 'Null'
)
SELECT club, CAST(year(joined_date) AS INTEGER) AS joined_year, count(*) AS players, avg(overall) AS mean_overall
FROM parsed
GROUP BY ALL

-- Every club's best 4-4-2 selection: rows selected, slots filled, mean overall and dense rank.
WITH rules AS (
    SELECT position, slot, quota FROM formations WHERE formation = '4-4-2'
),
eligible AS (
    SELECT r.club, f.slot, f.quota, r.overall
    FROM roster_raw r JOIN rules f ON r.position = f.position
    WHERE r.club IS NOT NULL AND r.club <> 'Null'
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY club, slot ORDER BY overall DESC NULLS LAST) AS rnk
    FROM eligible
),
clubs AS (
    SELECT club, count(*) AS selected, count(DISTINCT slot) AS slots_filled, avg(overall) AS mean_overall
    FROM ranked WHERE rnk <= quota GROUP BY club
)
SELECT club, selected, slots_filled, mean_overall,
       CAST(dense_rank() OVER (ORDER BY mean_overall DESC NULLS LAST) AS INTEGER) AS strength_rank
FROM clubs

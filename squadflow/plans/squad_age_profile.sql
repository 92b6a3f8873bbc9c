-- Age structure of every real club.
SELECT club, count(*) AS players, avg(age) AS mean_age, min(age) AS min_age, max(age) AS max_age,
       count(*) FILTER (WHERE age < 21) AS under_21, count(*) FILTER (WHERE age IS NULL) AS unknown_age
FROM roster_raw
WHERE club IS NOT NULL AND club <> 'Null'
GROUP BY club

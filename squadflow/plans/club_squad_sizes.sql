-- Lines and distinct player ids per club text as written (NULL forms one group).
SELECT club, count(*) AS rows, count(DISTINCT id) AS players
FROM roster_raw
GROUP BY club

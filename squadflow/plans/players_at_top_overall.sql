-- All distinct players sharing the highest overall rating.
WITH players AS (SELECT DISTINCT id, name, club, position, overall FROM roster_raw)
SELECT id, name, club, position, overall
FROM players
WHERE overall = (SELECT max(overall) FROM players)

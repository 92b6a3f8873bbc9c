-- Clubs tied for the most left-footed midfielders under 30 on the roster after all change files.
WITH latest AS (
    SELECT * EXCLUDE (delta_date, updated_at) FROM roster_deltas
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
current AS (
    SELECT * FROM latest
    UNION ALL BY NAME
    SELECT DISTINCT * FROM roster_raw WHERE id NOT IN (SELECT id FROM latest)
),
cohort AS (
    SELECT club, count(*) AS players
    FROM current
    WHERE position IN ('RWM', 'RM', 'RCM', 'CM', 'CAM', 'CDM', 'LCM', 'LM', 'LWM')
      AND preferred_foot = 'Left' AND age < 30 AND club IS NOT NULL AND club <> 'Null'
    GROUP BY club
)
SELECT club, players FROM cohort WHERE players = (SELECT max(players) FROM cohort)

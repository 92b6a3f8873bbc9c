-- Pearson correlation of every skill with the overall rating, per position.
WITH players AS (SELECT DISTINCT id, position, overall, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes FROM roster_raw WHERE position IS NOT NULL),
long AS (
    FROM players UNPIVOT INCLUDE NULLS (rating FOR attribute IN (COLUMNS(* EXCLUDE (id, position, overall))))
),
found AS (
    SELECT position, attribute, count(*) FILTER (rating IS NOT NULL AND overall IS NOT NULL) AS players,
           CASE WHEN min(rating) FILTER (overall IS NOT NULL) < max(rating) FILTER (overall IS NOT NULL)
                 AND min(overall) FILTER (rating IS NOT NULL) < max(overall) FILTER (rating IS NOT NULL)
                THEN round(corr(rating, overall), 6) END AS correlation
    FROM long
    GROUP BY position, attribute
)
SELECT *, CAST(row_number() OVER (PARTITION BY position ORDER BY correlation DESC NULLS LAST, attribute) AS INTEGER)
       AS relevance_rank
FROM found

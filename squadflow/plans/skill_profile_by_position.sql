-- Mean and count of each skill for every exact position text.
WITH skills AS (
    SELECT position, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes FROM roster_raw WHERE position IS NOT NULL
),
means AS (SELECT position, avg(COLUMNS(* EXCLUDE (position))) FROM skills GROUP BY position),
counts AS (SELECT position, count(COLUMNS(* EXCLUDE (position))) FROM skills GROUP BY position),
mean_long AS (UNPIVOT means ON COLUMNS(* EXCLUDE (position)) INTO NAME attribute VALUE mean),
count_long AS (UNPIVOT counts ON COLUMNS(* EXCLUDE (position)) INTO NAME attribute VALUE rated)
SELECT c.position, c.attribute, m.mean, c.rated
FROM count_long c LEFT JOIN mean_long m USING (position, attribute)

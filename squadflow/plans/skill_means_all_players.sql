-- Mean and count of non-NULL values of every skill over all lines of the player file.
WITH skills AS (
    SELECT crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes FROM roster_raw
),
means AS (SELECT avg(COLUMNS(*)) FROM skills),
counts AS (SELECT count(COLUMNS(*)) FROM skills),
mean_long AS (UNPIVOT means ON COLUMNS(*) INTO NAME attribute VALUE mean),
count_long AS (UNPIVOT counts ON COLUMNS(*) INTO NAME attribute VALUE rated)
SELECT c.attribute, m.mean, c.rated
FROM count_long c LEFT JOIN mean_long m USING (attribute)

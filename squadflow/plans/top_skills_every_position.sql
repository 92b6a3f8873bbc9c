-- For every position, the five skills with the highest mean among players rated 74 or more.
WITH cohort AS (
    SELECT position, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes
    FROM roster_raw
    WHERE position IS NOT NULL AND overall >= 74
),
means AS (SELECT position, avg(COLUMNS(* EXCLUDE (position))) FROM cohort GROUP BY position),
long AS (UNPIVOT means ON COLUMNS(* EXCLUDE (position)) INTO NAME attribute VALUE mean)
SELECT position,
       CAST(row_number() OVER (PARTITION BY position ORDER BY mean DESC, attribute ASC) AS INTEGER) AS rank,
       attribute, mean
FROM long
QUALIFY rank <= 5

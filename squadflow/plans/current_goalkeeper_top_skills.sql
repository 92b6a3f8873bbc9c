-- The 4 skills with the highest mean among current goalkeepers rated 74 or more (after all change files).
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
    SELECT crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes FROM current WHERE position = 'GK' AND overall >= 74
),
means AS (SELECT avg(COLUMNS(*)) FROM cohort),
long AS (UNPIVOT means ON COLUMNS(*) INTO NAME attribute VALUE mean)
SELECT CAST(row_number() OVER (ORDER BY mean DESC, attribute ASC) AS INTEGER) AS rank, attribute, mean
FROM long
QUALIFY rank <= 4

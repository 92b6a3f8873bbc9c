-- Per column of the raw player file: lines, NULLs, blank texts and distinct non-NULL values.
SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, rows, nulls, CAST(blanks AS BIGINT) AS blanks,
       distinct_values
FROM (
SELECT 'id' AS column_name, 1 AS ordinal, count(*) AS rows, count(*) - count(id) AS nulls,
       0 AS blanks, count(DISTINCT id) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'name' AS column_name, 2 AS ordinal, count(*) AS rows, count(*) - count(name) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(name, '\s*')) AS blanks, count(DISTINCT name) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'age' AS column_name, 3 AS ordinal, count(*) AS rows, count(*) - count(age) AS nulls,
       0 AS blanks, count(DISTINCT age) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'photo' AS column_name, 4 AS ordinal, count(*) AS rows, count(*) - count(photo) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(photo, '\s*')) AS blanks, count(DISTINCT photo) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'nationality' AS column_name, 5 AS ordinal, count(*) AS rows, count(*) - count(nationality) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(nationality, '\s*')) AS blanks, count(DISTINCT nationality) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'flag' AS column_name, 6 AS ordinal, count(*) AS rows, count(*) - count(flag) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(flag, '\s*')) AS blanks, count(DISTINCT flag) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'overall' AS column_name, 7 AS ordinal, count(*) AS rows, count(*) - count(overall) AS nulls,
       0 AS blanks, count(DISTINCT overall) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'potential' AS column_name, 8 AS ordinal, count(*) AS rows, count(*) - count(potential) AS nulls,
       0 AS blanks, count(DISTINCT potential) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'club' AS column_name, 9 AS ordinal, count(*) AS rows, count(*) - count(club) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(club, '\s*')) AS blanks, count(DISTINCT club) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'club_logo' AS column_name, 10 AS ordinal, count(*) AS rows, count(*) - count(club_logo) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(club_logo, '\s*')) AS blanks, count(DISTINCT club_logo) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'value' AS column_name, 11 AS ordinal, count(*) AS rows, count(*) - count(value) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(value, '\s*')) AS blanks, count(DISTINCT value) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'wage' AS column_name, 12 AS ordinal, count(*) AS rows, count(*) - count(wage) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(wage, '\s*')) AS blanks, count(DISTINCT wage) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'special' AS column_name, 13 AS ordinal, count(*) AS rows, count(*) - count(special) AS nulls,
       0 AS blanks, count(DISTINCT special) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'preferred_foot' AS column_name, 14 AS ordinal, count(*) AS rows, count(*) - count(preferred_foot) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(preferred_foot, '\s*')) AS blanks, count(DISTINCT preferred_foot) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'international_reputation' AS column_name, 15 AS ordinal, count(*) AS rows, count(*) - count(international_reputation) AS nulls,
       0 AS blanks, count(DISTINCT international_reputation) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'weak_foot' AS column_name, 16 AS ordinal, count(*) AS rows, count(*) - count(weak_foot) AS nulls,
       0 AS blanks, count(DISTINCT weak_foot) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'skill_moves' AS column_name, 17 AS ordinal, count(*) AS rows, count(*) - count(skill_moves) AS nulls,
       0 AS blanks, count(DISTINCT skill_moves) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'work_rate' AS column_name, 18 AS ordinal, count(*) AS rows, count(*) - count(work_rate) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(work_rate, '\s*')) AS blanks, count(DISTINCT work_rate) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'body_type' AS column_name, 19 AS ordinal, count(*) AS rows, count(*) - count(body_type) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(body_type, '\s*')) AS blanks, count(DISTINCT body_type) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'real_face' AS column_name, 20 AS ordinal, count(*) AS rows, count(*) - count(real_face) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(real_face, '\s*')) AS blanks, count(DISTINCT real_face) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'position' AS column_name, 21 AS ordinal, count(*) AS rows, count(*) - count(position) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(position, '\s*')) AS blanks, count(DISTINCT position) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'jersey_number' AS column_name, 22 AS ordinal, count(*) AS rows, count(*) - count(jersey_number) AS nulls,
       0 AS blanks, count(DISTINCT jersey_number) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'joined' AS column_name, 23 AS ordinal, count(*) AS rows, count(*) - count(joined) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(joined, '\s*')) AS blanks, count(DISTINCT joined) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'loaned_from' AS column_name, 24 AS ordinal, count(*) AS rows, count(*) - count(loaned_from) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(loaned_from, '\s*')) AS blanks, count(DISTINCT loaned_from) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'contract_valid_until' AS column_name, 25 AS ordinal, count(*) AS rows, count(*) - count(contract_valid_until) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(contract_valid_until, '\s*')) AS blanks, count(DISTINCT contract_valid_until) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'height' AS column_name, 26 AS ordinal, count(*) AS rows, count(*) - count(height) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(height, '\s*')) AS blanks, count(DISTINCT height) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'weight' AS column_name, 27 AS ordinal, count(*) AS rows, count(*) - count(weight) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(weight, '\s*')) AS blanks, count(DISTINCT weight) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'crossing' AS column_name, 28 AS ordinal, count(*) AS rows, count(*) - count(crossing) AS nulls,
       0 AS blanks, count(DISTINCT crossing) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'finishing' AS column_name, 29 AS ordinal, count(*) AS rows, count(*) - count(finishing) AS nulls,
       0 AS blanks, count(DISTINCT finishing) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'heading_accuracy' AS column_name, 30 AS ordinal, count(*) AS rows, count(*) - count(heading_accuracy) AS nulls,
       0 AS blanks, count(DISTINCT heading_accuracy) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'short_passing' AS column_name, 31 AS ordinal, count(*) AS rows, count(*) - count(short_passing) AS nulls,
       0 AS blanks, count(DISTINCT short_passing) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'volleys' AS column_name, 32 AS ordinal, count(*) AS rows, count(*) - count(volleys) AS nulls,
       0 AS blanks, count(DISTINCT volleys) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'dribbling' AS column_name, 33 AS ordinal, count(*) AS rows, count(*) - count(dribbling) AS nulls,
       0 AS blanks, count(DISTINCT dribbling) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'curve' AS column_name, 34 AS ordinal, count(*) AS rows, count(*) - count(curve) AS nulls,
       0 AS blanks, count(DISTINCT curve) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'fk_accuracy' AS column_name, 35 AS ordinal, count(*) AS rows, count(*) - count(fk_accuracy) AS nulls,
       0 AS blanks, count(DISTINCT fk_accuracy) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'long_passing' AS column_name, 36 AS ordinal, count(*) AS rows, count(*) - count(long_passing) AS nulls,
       0 AS blanks, count(DISTINCT long_passing) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'ball_control' AS column_name, 37 AS ordinal, count(*) AS rows, count(*) - count(ball_control) AS nulls,
       0 AS blanks, count(DISTINCT ball_control) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'acceleration' AS column_name, 38 AS ordinal, count(*) AS rows, count(*) - count(acceleration) AS nulls,
       0 AS blanks, count(DISTINCT acceleration) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'sprint_speed' AS column_name, 39 AS ordinal, count(*) AS rows, count(*) - count(sprint_speed) AS nulls,
       0 AS blanks, count(DISTINCT sprint_speed) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'agility' AS column_name, 40 AS ordinal, count(*) AS rows, count(*) - count(agility) AS nulls,
       0 AS blanks, count(DISTINCT agility) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'reactions' AS column_name, 41 AS ordinal, count(*) AS rows, count(*) - count(reactions) AS nulls,
       0 AS blanks, count(DISTINCT reactions) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'balance' AS column_name, 42 AS ordinal, count(*) AS rows, count(*) - count(balance) AS nulls,
       0 AS blanks, count(DISTINCT balance) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'shot_power' AS column_name, 43 AS ordinal, count(*) AS rows, count(*) - count(shot_power) AS nulls,
       0 AS blanks, count(DISTINCT shot_power) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'jumping' AS column_name, 44 AS ordinal, count(*) AS rows, count(*) - count(jumping) AS nulls,
       0 AS blanks, count(DISTINCT jumping) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'stamina' AS column_name, 45 AS ordinal, count(*) AS rows, count(*) - count(stamina) AS nulls,
       0 AS blanks, count(DISTINCT stamina) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'strength' AS column_name, 46 AS ordinal, count(*) AS rows, count(*) - count(strength) AS nulls,
       0 AS blanks, count(DISTINCT strength) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'long_shots' AS column_name, 47 AS ordinal, count(*) AS rows, count(*) - count(long_shots) AS nulls,
       0 AS blanks, count(DISTINCT long_shots) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'aggression' AS column_name, 48 AS ordinal, count(*) AS rows, count(*) - count(aggression) AS nulls,
       0 AS blanks, count(DISTINCT aggression) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'interceptions' AS column_name, 49 AS ordinal, count(*) AS rows, count(*) - count(interceptions) AS nulls,
       0 AS blanks, count(DISTINCT interceptions) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'positioning' AS column_name, 50 AS ordinal, count(*) AS rows, count(*) - count(positioning) AS nulls,
       0 AS blanks, count(DISTINCT positioning) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'vision' AS column_name, 51 AS ordinal, count(*) AS rows, count(*) - count(vision) AS nulls,
       0 AS blanks, count(DISTINCT vision) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'penalties' AS column_name, 52 AS ordinal, count(*) AS rows, count(*) - count(penalties) AS nulls,
       0 AS blanks, count(DISTINCT penalties) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'composure' AS column_name, 53 AS ordinal, count(*) AS rows, count(*) - count(composure) AS nulls,
       0 AS blanks, count(DISTINCT composure) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'marking' AS column_name, 54 AS ordinal, count(*) AS rows, count(*) - count(marking) AS nulls,
       0 AS blanks, count(DISTINCT marking) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'standing_tackle' AS column_name, 55 AS ordinal, count(*) AS rows, count(*) - count(standing_tackle) AS nulls,
       0 AS blanks, count(DISTINCT standing_tackle) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'sliding_tackle' AS column_name, 56 AS ordinal, count(*) AS rows, count(*) - count(sliding_tackle) AS nulls,
       0 AS blanks, count(DISTINCT sliding_tackle) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'gk_diving' AS column_name, 57 AS ordinal, count(*) AS rows, count(*) - count(gk_diving) AS nulls,
       0 AS blanks, count(DISTINCT gk_diving) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'gk_handling' AS column_name, 58 AS ordinal, count(*) AS rows, count(*) - count(gk_handling) AS nulls,
       0 AS blanks, count(DISTINCT gk_handling) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'gk_kicking' AS column_name, 59 AS ordinal, count(*) AS rows, count(*) - count(gk_kicking) AS nulls,
       0 AS blanks, count(DISTINCT gk_kicking) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'gk_positioning' AS column_name, 60 AS ordinal, count(*) AS rows, count(*) - count(gk_positioning) AS nulls,
       0 AS blanks, count(DISTINCT gk_positioning) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'gk_reflexes' AS column_name, 61 AS ordinal, count(*) AS rows, count(*) - count(gk_reflexes) AS nulls,
       0 AS blanks, count(DISTINCT gk_reflexes) AS distinct_values FROM roster_raw
UNION ALL
SELECT 'release_clause' AS column_name, 62 AS ordinal, count(*) AS rows, count(*) - count(release_clause) AS nulls,
       count(*) FILTER (WHERE regexp_full_match(release_clause, '\s*')) AS blanks, count(DISTINCT release_clause) AS distinct_values FROM roster_raw
)

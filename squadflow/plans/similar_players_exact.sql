-- For every good player (overall >= 74, all skills known), the five nearest other good players.
WITH good AS (
    SELECT DISTINCT id, crossing, finishing, heading_accuracy, short_passing, volleys, dribbling, curve, fk_accuracy, long_passing, ball_control, acceleration, sprint_speed, agility, reactions, balance, shot_power, jumping, stamina, strength, long_shots, aggression, interceptions, positioning, vision, penalties, composure, marking, standing_tackle, sliding_tackle, gk_diving, gk_handling, gk_kicking, gk_positioning, gk_reflexes
    FROM roster_raw
    WHERE overall >= 74 AND crossing IS NOT NULL AND finishing IS NOT NULL AND heading_accuracy IS NOT NULL AND short_passing IS NOT NULL AND volleys IS NOT NULL AND dribbling IS NOT NULL AND curve IS NOT NULL AND fk_accuracy IS NOT NULL AND long_passing IS NOT NULL AND ball_control IS NOT NULL AND acceleration IS NOT NULL AND sprint_speed IS NOT NULL AND agility IS NOT NULL AND reactions IS NOT NULL AND balance IS NOT NULL AND shot_power IS NOT NULL AND jumping IS NOT NULL AND stamina IS NOT NULL AND strength IS NOT NULL AND long_shots IS NOT NULL AND aggression IS NOT NULL AND interceptions IS NOT NULL AND positioning IS NOT NULL AND vision IS NOT NULL AND penalties IS NOT NULL AND composure IS NOT NULL AND marking IS NOT NULL AND standing_tackle IS NOT NULL AND sliding_tackle IS NOT NULL AND gk_diving IS NOT NULL AND gk_handling IS NOT NULL AND gk_kicking IS NOT NULL AND gk_positioning IS NOT NULL AND gk_reflexes IS NOT NULL
),
pairs AS (
    SELECT a.id, b.id AS neighbour_id,
           sqrt(CAST((a.crossing - b.crossing) * (a.crossing - b.crossing) + (a.finishing - b.finishing) * (a.finishing - b.finishing) + (a.heading_accuracy - b.heading_accuracy) * (a.heading_accuracy - b.heading_accuracy) + (a.short_passing - b.short_passing) * (a.short_passing - b.short_passing) + (a.volleys - b.volleys) * (a.volleys - b.volleys) + (a.dribbling - b.dribbling) * (a.dribbling - b.dribbling) + (a.curve - b.curve) * (a.curve - b.curve) + (a.fk_accuracy - b.fk_accuracy) * (a.fk_accuracy - b.fk_accuracy) + (a.long_passing - b.long_passing) * (a.long_passing - b.long_passing) + (a.ball_control - b.ball_control) * (a.ball_control - b.ball_control) + (a.acceleration - b.acceleration) * (a.acceleration - b.acceleration) + (a.sprint_speed - b.sprint_speed) * (a.sprint_speed - b.sprint_speed) + (a.agility - b.agility) * (a.agility - b.agility) + (a.reactions - b.reactions) * (a.reactions - b.reactions) + (a.balance - b.balance) * (a.balance - b.balance) + (a.shot_power - b.shot_power) * (a.shot_power - b.shot_power) + (a.jumping - b.jumping) * (a.jumping - b.jumping) + (a.stamina - b.stamina) * (a.stamina - b.stamina) + (a.strength - b.strength) * (a.strength - b.strength) + (a.long_shots - b.long_shots) * (a.long_shots - b.long_shots) + (a.aggression - b.aggression) * (a.aggression - b.aggression) + (a.interceptions - b.interceptions) * (a.interceptions - b.interceptions) + (a.positioning - b.positioning) * (a.positioning - b.positioning) + (a.vision - b.vision) * (a.vision - b.vision) + (a.penalties - b.penalties) * (a.penalties - b.penalties) + (a.composure - b.composure) * (a.composure - b.composure) + (a.marking - b.marking) * (a.marking - b.marking) + (a.standing_tackle - b.standing_tackle) * (a.standing_tackle - b.standing_tackle) + (a.sliding_tackle - b.sliding_tackle) * (a.sliding_tackle - b.sliding_tackle) + (a.gk_diving - b.gk_diving) * (a.gk_diving - b.gk_diving) + (a.gk_handling - b.gk_handling) * (a.gk_handling - b.gk_handling) + (a.gk_kicking - b.gk_kicking) * (a.gk_kicking - b.gk_kicking) + (a.gk_positioning - b.gk_positioning) * (a.gk_positioning - b.gk_positioning) + (a.gk_reflexes - b.gk_reflexes) * (a.gk_reflexes - b.gk_reflexes) AS DOUBLE)) AS distance
    FROM good a JOIN good b ON a.id <> b.id
)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance, neighbour_id) AS INTEGER) AS neighbour_rank,
       neighbour_id, distance
FROM pairs
QUALIFY neighbour_rank <= 5

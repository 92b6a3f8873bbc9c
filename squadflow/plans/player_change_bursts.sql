-- Runs of two or more changes of a player, each less than an hour after the one before.
WITH changes AS (SELECT DISTINCT id, timezone('UTC', updated_at) AS changed FROM roster_deltas),
starts AS (
    SELECT id, changed, coalesce(changed - lag(changed) OVER (PARTITION BY id ORDER BY changed) >= INTERVAL 1 HOUR, TRUE) AS first
    FROM changes
),
bursts AS (SELECT id, changed, count(*) FILTER (first) OVER (PARTITION BY id ORDER BY changed) AS burst FROM starts)
SELECT id, min(changed) AS started_at, max(changed) AS ended_at, count(*) AS changes
FROM bursts
GROUP BY id, burst
HAVING count(*) > 1

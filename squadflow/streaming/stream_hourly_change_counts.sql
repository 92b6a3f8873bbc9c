-- Per UTC hour of change time: distinct (id, updated_at) changes and distinct players.
WITH d AS (
    SELECT DISTINCT id, timezone('UTC', updated_at) AS ts FROM roster_deltas
)
SELECT date_trunc('hour', ts) AS window_start, date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS changes, count(DISTINCT id) AS players
FROM d
GROUP BY 1, 2

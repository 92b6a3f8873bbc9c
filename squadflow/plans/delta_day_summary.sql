-- Per file day: rows, distinct changes, repeats, distinct players, first-seen players and late rows.
WITH d AS (
    SELECT id, delta_date, timezone('UTC', updated_at) AS ts FROM roster_deltas
),
first_seen AS (
    SELECT id, min(delta_date) AS delta_date FROM d GROUP BY id
),
new AS (
    SELECT delta_date, count(*) AS new_players FROM first_seen
    WHERE id NOT IN (SELECT id FROM roster_raw) GROUP BY delta_date
),
days AS (
    SELECT delta_date, count(*) AS rows, count(DISTINCT (id, ts)) AS changes, count(DISTINCT id) AS players,
           count(*) FILTER (WHERE CAST(ts AS DATE) < delta_date) AS late_rows
    FROM d GROUP BY delta_date
)
SELECT days.delta_date, rows, changes, rows - changes AS repeats, players,
       coalesce(new.new_players, 0) AS new_players, late_rows
FROM days LEFT JOIN new USING (delta_date)

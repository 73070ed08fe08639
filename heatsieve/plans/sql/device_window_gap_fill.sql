-- uses: archived_readings
WITH windows AS (
    SELECT device_id, window_start, count(*) AS event_count, avg(temperature) AS mean,
           lead(window_start) OVER in_order AS next_start, lead(mean) OVER in_order AS next_mean
    FROM archived_readings
    GROUP BY device_id, window_start
    WINDOW in_order AS (PARTITION BY device_id ORDER BY window_start)
), holes AS (
    SELECT *, unnest(range(window_start + INTERVAL 5 MINUTE, next_start, INTERVAL 5 MINUTE)) AS hole
    FROM windows
    WHERE next_start <= window_start + INTERVAL 60 MINUTE
)
SELECT device_id, window_start, event_count, mean AS avg_temperature, false AS filled FROM windows
UNION ALL
SELECT device_id, hole, 0,
       mean + (next_mean - mean) * epoch(hole - window_start) / epoch(next_start - window_start), true
FROM holes

-- uses: readings
WITH sized AS (
    SELECT *, unnest([1, 10]) AS window_minutes FROM readings
)
SELECT window_minutes, start AS window_start, start + to_minutes(window_minutes) AS window_end,
       device_id, avg(temperature) AS avg_temperature, count(*) AS event_count
FROM (SELECT *, time_bucket(to_minutes(window_minutes), event_timestamp) AS start FROM sized)
GROUP BY ALL

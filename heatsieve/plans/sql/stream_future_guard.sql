-- uses: readings
WITH credible AS (
    SELECT * FROM readings WHERE event_timestamp <= arrived_at + INTERVAL 10 MINUTE
)
SELECT window_start, window_end, country, count(*) AS event_count,
       avg(temperature) AS avg_temperature
FROM credible
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM credible)
GROUP BY ALL

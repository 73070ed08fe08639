-- uses: file_readings
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, country,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start FROM file_readings)
GROUP BY ALL

-- uses: readings
SELECT window_start, window_end, device_id, avg(temperature) AS avg_temperature,
       count(*) AS event_count
FROM readings
GROUP BY ALL

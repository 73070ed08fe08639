-- uses: delivered_readings
SELECT window_start, window_end, device_id, avg(temperature) AS avg_temperature,
       count(*) AS event_count
FROM delivered_readings
WHERE NOT is_late AND window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM readings)
GROUP BY ALL

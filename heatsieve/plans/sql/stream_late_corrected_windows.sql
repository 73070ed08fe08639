-- uses: delivered_readings
SELECT window_start, window_end, device_id, avg(temperature) AS avg_temperature,
       count(*) AS event_count, count(*) FILTER (is_late) AS late_count
FROM delivered_readings
GROUP BY ALL

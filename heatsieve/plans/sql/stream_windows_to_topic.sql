-- uses: delivered_readings
SELECT window_start, window_end, country,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM delivered_readings
WHERE NOT is_late
GROUP BY ALL

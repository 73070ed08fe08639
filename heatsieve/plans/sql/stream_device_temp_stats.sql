-- uses: readings
SELECT window_start, window_end, device_id, count(*) AS event_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS avg_temperature, stddev_samp(temperature) AS stddev_temperature
FROM readings
GROUP BY ALL

-- uses: device_temp_5m
SELECT date_trunc('hour', window_start) AS hour_start, device_id, count(*) AS window_count,
       sum(w.event_count)::BIGINT AS event_count,
       weighted_avg(w.avg_temperature, w.event_count) AS avg_temperature,
       max(w.avg_temperature) AS peak_window_avg
FROM device_temp_5m AS w
WHERE hour_start + INTERVAL 70 MINUTE <= (SELECT max(event_timestamp) FROM readings)
GROUP BY hour_start, device_id

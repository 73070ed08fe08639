-- uses: readings, archived_readings
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, device_id,
       avg(temperature) AS avg_temperature, count(*) AS event_count,
       CASE count(msg_offset) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
            ELSE 'updated' END AS merge_action
FROM (SELECT * FROM archived_readings UNION ALL BY NAME SELECT * FROM readings)
GROUP BY window_start, device_id

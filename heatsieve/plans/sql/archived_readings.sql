-- uses: judged_events
SELECT device_id, event_timestamp, temperature, country,
       time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start
FROM judged_events
WHERE is_reading AND raw_message IS NULL

-- uses: device_temp_5m
SELECT * FROM device_temp_5m
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM readings)

-- uses: readings
SELECT device_id, event_timestamp, temperature, country FROM readings

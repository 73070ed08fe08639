-- uses: readings
SELECT DISTINCT device_id, event_timestamp, temperature, country FROM readings

-- uses: archived_readings
SELECT device_id, event_timestamp, temperature, country, event_timestamp::DATE AS event_date
FROM archived_readings

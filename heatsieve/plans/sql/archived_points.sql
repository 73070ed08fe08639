-- uses: archived_readings
SELECT device_id, event_timestamp, max(temperature) AS temperature
FROM archived_readings
GROUP BY ALL

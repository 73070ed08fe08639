-- uses: readings
SELECT device_id, count(*) AS event_count, max(event_timestamp) AS last_event_timestamp,
       avg(temperature) AS avg_temperature
FROM readings
GROUP BY ALL

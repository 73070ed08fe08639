-- uses: readings
SELECT device_id, event_timestamp, count(*) AS event_count,
       count(DISTINCT (temperature, country)) AS version_count,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       last(temperature ORDER BY arrived_at, msg_partition, msg_offset) AS last_temperature,
       last(country ORDER BY arrived_at, msg_partition, msg_offset) AS last_country
FROM readings
GROUP BY device_id, event_timestamp
HAVING version_count > 1

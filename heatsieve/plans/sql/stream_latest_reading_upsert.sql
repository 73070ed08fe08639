-- uses: readings, archived_readings
SELECT device_id, event_timestamp, temperature, country, origin
FROM (SELECT *, 'archive' AS origin FROM archived_readings
      UNION ALL BY NAME SELECT *, 'topic' AS origin FROM readings)
QUALIFY row_number() OVER (PARTITION BY device_id
    ORDER BY event_timestamp DESC, temperature DESC, country DESC, origin) = 1

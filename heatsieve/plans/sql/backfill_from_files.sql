-- uses: readings, file_readings
SELECT device_id, event_timestamp, temperature, country, file_id, line_no
FROM file_readings ANTI JOIN readings USING (device_id, event_timestamp, temperature, country)
QUALIFY row_number() OVER (PARTITION BY device_id, event_timestamp, temperature, country
                           ORDER BY file_id, line_no) = 1

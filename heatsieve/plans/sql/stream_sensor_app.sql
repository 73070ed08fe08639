-- uses: stream_valid_events, stream_invalid_events, device_temp_5m, country_5m
SELECT 'valid_events' AS output_name, * FROM stream_valid_events
UNION ALL BY NAME SELECT 'invalid_events' AS output_name, * FROM stream_invalid_events
UNION ALL BY NAME SELECT 'device_temp_agg' AS output_name, * FROM device_temp_5m
UNION ALL BY NAME SELECT 'country_agg' AS output_name, * FROM country_5m

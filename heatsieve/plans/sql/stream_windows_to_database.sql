-- uses: delivered_readings
SELECT if(device_id IS NULL, 'country_agg', 'device_temp_agg') AS table_name,
       window_start, window_end, coalesce(device_id, country) AS group_key,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM delivered_readings
WHERE NOT is_late
GROUP BY window_start, window_end, GROUPING SETS (device_id, country)

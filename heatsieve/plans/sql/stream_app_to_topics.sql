-- uses: readings, routed_records
WITH timely AS (
    SELECT *, max(event_timestamp) OVER (ORDER BY arrived_at::DATE
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM readings
    WHERE strict_reason = 'valid'
    QUALIFY watermark IS NULL OR window_end > watermark
)
SELECT topic AS output_name, * EXCLUDE (topic, msg_partition, msg_offset) FROM routed_records
UNION ALL BY NAME
SELECT if(device_id IS NULL, 'country_agg', 'device_temp_agg') AS output_name, device_id, country,
       window_start, window_end, avg(temperature) AS avg_temperature, count(*) AS event_count
FROM timely
GROUP BY window_start, window_end, GROUPING SETS (device_id, country)

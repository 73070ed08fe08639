-- uses: judged_records
SELECT msg_partition, msg_offset, arrived_at, raw_message, strict_reason, is_strict,
       device_id, event_timestamp, temperature, country,
       time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
       window_start + INTERVAL 5 MINUTE AS window_end
FROM judged_records
WHERE is_reading

-- uses: judged_records
SELECT msg_partition, msg_offset, raw_message, device_id, event_time, temperature, country
FROM judged_records

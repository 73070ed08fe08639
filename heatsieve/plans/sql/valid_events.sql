-- uses: readings
SELECT msg_partition, msg_offset, device_id, event_timestamp, temperature, country FROM readings

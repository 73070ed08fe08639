-- uses: judged_records
-- What consumers decode from the two output topics; the text of the payload is not fixed.
SELECT msg_partition, msg_offset, 'processed-events' AS topic,
       device_id, event_timestamp, temperature, country
FROM judged_records WHERE strict_reason = 'valid'
UNION ALL BY NAME
SELECT msg_partition, msg_offset, 'invalid-events' AS topic,
       raw_message, strict_reason AS validation_reason
FROM judged_records WHERE strict_reason <> 'valid'

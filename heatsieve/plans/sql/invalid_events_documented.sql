-- uses: judged_records
SELECT msg_partition, msg_offset, raw_message, strict_reason AS validation_reason
FROM judged_records
WHERE strict_reason <> 'valid'

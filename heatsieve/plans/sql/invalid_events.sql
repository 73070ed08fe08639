-- uses: judged_records
SELECT msg_partition, msg_offset, raw_message, basic_reason AS validation_reason
FROM judged_records
WHERE basic_reason <> 'valid'

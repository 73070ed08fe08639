-- uses: judged_records
SELECT msg_partition, msg_offset, basic_reason = 'valid' AS is_valid,
       basic_reason AS validation_reason
FROM judged_records

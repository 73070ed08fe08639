-- uses: judged_records
SELECT msg_partition, msg_offset, strict_reason = 'valid' AS is_valid,
       strict_reason AS validation_reason
FROM judged_records

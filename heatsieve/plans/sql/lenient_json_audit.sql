-- uses: readings
SELECT msg_partition, msg_offset, NOT is_strict AS not_strict,
       bool_or(name IN ('device_id', 'country') AND json_type <> 'string') AS coerced_field,
       max(occurrences) > 1 AS repeated_name
FROM readings JOIN object_members USING (raw_message)
GROUP BY msg_partition, msg_offset, is_strict
HAVING not_strict OR coerced_field OR repeated_name

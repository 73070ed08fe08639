-- uses: event_time_multi_format
WITH quoted AS (
    SELECT raw_message, try_cast(text AS DOUBLE) AS unquoted
    FROM object_members
    WHERE name = 'temperature' AND json_type = 'string' AND regexp_full_match(text, '-?\d+(\.\d+)?')
), repaired AS (
    SELECT msg_partition, msg_offset, strict_reason AS old_reason, country,
           CASE WHEN device_status = 'ok' THEN device_id ELSE sender END AS device,
           times.event_timestamp AS instant, coalesce(temperature, unquoted) AS degrees,
           CASE WHEN old_reason = 'malformed_json' THEN old_reason
                WHEN coalesce(trim(device, ' '), '') = '' THEN 'missing_device_id'
                WHEN time_format IS NULL THEN 'missing_event_time'
                WHEN instant IS NULL THEN 'invalid_event_time'
                WHEN degrees IS NULL THEN 'missing_temperature'
                WHEN degrees = -999 THEN 'invalid_sentinel_temperature'
                WHEN degrees NOT BETWEEN -50 AND 60 THEN 'temperature_out_of_range'
                WHEN country_status = 'missing' THEN 'missing_country'
                WHEN country_status = 'invalid' THEN 'invalid_country_format'
                ELSE 'valid' END AS new_reason
    FROM judged_records
    LEFT JOIN event_time_multi_format AS times USING (msg_partition, msg_offset)
    LEFT JOIN quoted USING (raw_message)
    WHERE strict_reason <> 'valid'
)
SELECT msg_partition, msg_offset, old_reason, new_reason, device AS device_id,
       instant AS event_timestamp, degrees AS temperature, country
FROM repaired WHERE new_reason = 'valid'
UNION ALL BY NAME
SELECT msg_partition, msg_offset, old_reason, new_reason FROM repaired WHERE new_reason <> 'valid'

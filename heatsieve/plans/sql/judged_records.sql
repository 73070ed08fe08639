-- uses: judged_events
-- Every record with its fields and its reason under the basic and the strict rules.
SELECT *,
       CASE WHEN device_status IS DISTINCT FROM 'ok' THEN 'missing_device_id'
            WHEN time_status = 'missing' THEN 'missing_event_time'
            ELSE value_reason END AS basic_reason,
       CASE WHEN object IS NULL OR has_non_finite THEN 'malformed_json'
            WHEN device_status = 'ok' AND time_status = 'invalid' THEN 'invalid_event_time'
            ELSE basic_reason END AS strict_reason
FROM decoded_records
LEFT JOIN opening_objects USING (raw_message)
LEFT JOIN judged_events USING (raw_message)

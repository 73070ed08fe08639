-- uses: object_members
SELECT name AS member_name, json_type,
       (name IN ('device_id', 'event_time', 'country') AND json_type = 'string')
           OR (name = 'temperature' AND json_type = 'number') AS expected,
       count(*) AS record_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM decoded_records
JOIN opening_objects USING (raw_message)
JOIN object_members USING (raw_message)
WHERE is_strict
GROUP BY name, json_type

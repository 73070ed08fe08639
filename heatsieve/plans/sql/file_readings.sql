-- uses: judged_events
SELECT file_id, line_no, device_id, event_timestamp, temperature, country
FROM stripped_lines JOIN judged_events USING (raw_message)
WHERE is_reading

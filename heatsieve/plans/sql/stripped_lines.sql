SELECT file_id, line_no,
       regexp_replace(line_text, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g')
           AS raw_message
FROM event_file_lines

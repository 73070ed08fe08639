-- uses: stripped_lines
SELECT file_id, line_no, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS send_order,
       'raw-events' AS topic, raw_message AS message
FROM stripped_lines
WHERE raw_message <> ''

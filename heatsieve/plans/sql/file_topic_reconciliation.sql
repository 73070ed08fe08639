-- uses: stripped_lines
WITH matched AS (
    SELECT file_id, line_no, CASE
        WHEN raw_message = '' THEN 'blank'
        WHEN encode(raw_message) IN (SELECT msg_value FROM raw_events) THEN 'found'
        ELSE 'missing' END AS fate
    FROM stripped_lines
)
SELECT file_id, count(*) AS line_count, count(*) FILTER (fate = 'blank') AS blank_count,
       count(*) FILTER (fate = 'found') AS found_count,
       count(*) FILTER (fate = 'missing') AS missing_count,
       min(line_no) FILTER (fate = 'missing') AS first_missing_line
FROM matched
GROUP BY ALL

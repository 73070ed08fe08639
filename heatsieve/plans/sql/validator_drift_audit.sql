-- uses: judged_records
-- The last class lists the characters of Unicode numeric type Digit, such as superscripts.
SELECT msg_partition, msg_offset, basic_reason AS stream_reason, CASE
    WHEN regexp_full_match(coalesce(device_id, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
        THEN 'missing_device_id'
    WHEN regexp_full_match(coalesce(event_time, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
        THEN 'missing_event_time'
    WHEN temperature_status <> 'ok' AND NOT coalesce(isnan(temperature), false) THEN value_reason
    WHEN regexp_full_match(coalesce(country, ''), '[\t-\r\x1c-\x1f\x85\pZ]*')
        THEN 'missing_country'
    WHEN country_status = 'invalid' OR regexp_matches(country,
        '\p{Nd}|[²³¹፩-፱᧚⁰⁴-⁹₀-₉①-⑨⑴-⑼⒈-⒐⓪⓵-⓽⓿❶-❾➀-➈➊-➒'
        || '\x{10A40}-\x{10A43}\x{10E60}-\x{10E68}\x{11052}-\x{1105A}\x{1F100}-\x{1F10A}]')
        THEN 'invalid_country_format'
    ELSE 'valid' END AS row_reason
FROM judged_records
WHERE stream_reason <> row_reason

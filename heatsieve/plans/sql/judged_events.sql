-- uses: message_fields
-- The status of each field, for archived rows (which have no message) and for distinct messages.
WITH timed AS (
    SELECT *, CASE
        WHEN regexp_full_match(event_time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d\.\d{1,6}')
             AND event_time NOT LIKE '0000%'
        THEN try_cast(event_time AS TIMESTAMP) END AS event_timestamp
    FROM (SELECT * FROM message_fields UNION ALL BY NAME SELECT * FROM archived_events)
)
SELECT *,
       CASE WHEN coalesce(trim(device_id, ' '), '') = '' THEN 'missing' ELSE 'ok' END
           AS device_status,
       CASE WHEN coalesce(trim(event_time, ' '), '') = '' THEN 'missing'
            WHEN event_timestamp IS NULL THEN 'invalid' ELSE 'ok' END AS time_status,
       CASE WHEN temperature IS NULL THEN 'missing' WHEN temperature = -999 THEN 'sentinel'
            WHEN isnan(temperature) OR temperature NOT BETWEEN -50 AND 60 THEN 'out_of_range'
            ELSE 'ok' END AS temperature_status,
       CASE WHEN coalesce(trim(country, ' '), '') = '' THEN 'missing'
            WHEN regexp_matches(country, '[0-9@#$%^&*()]') THEN 'invalid' ELSE 'ok' END
           AS country_status,
       [device_status, time_status, temperature_status, country_status] = ['ok', 'ok', 'ok', 'ok']
           AS is_reading,
       CASE WHEN temperature_status = 'missing' THEN 'missing_temperature'
            WHEN temperature_status = 'sentinel' THEN 'invalid_sentinel_temperature'
            WHEN temperature_status = 'out_of_range' THEN 'temperature_out_of_range'
            WHEN country_status = 'missing' THEN 'missing_country'
            WHEN country_status = 'invalid' THEN 'invalid_country_format'
            ELSE 'valid' END AS value_reason
FROM timed

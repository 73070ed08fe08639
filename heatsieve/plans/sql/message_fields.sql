-- uses: object_members
SELECT raw_message,
       max(text) FILTER (name = 'device_id') AS device_id,
       max(text) FILTER (name = 'event_time') AS event_time,
       max(try_cast(text AS DOUBLE)) FILTER (name = 'temperature' AND (json_type = 'number'
           OR text IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF'))) AS temperature,
       max(text) FILTER (name = 'country') AS country
FROM object_members
GROUP BY raw_message

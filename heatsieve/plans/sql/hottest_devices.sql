-- uses: archived_readings
WITH devices AS (
    SELECT event_timestamp::DATE AS event_date, country, device_id,
           max(temperature) AS max_temperature,
           first(event_timestamp ORDER BY temperature DESC, event_timestamp) AS peak_at,
           count(*) AS event_count
    FROM archived_readings
    GROUP BY ALL
)
SELECT event_date, country,
       (row_number() OVER (PARTITION BY event_date, country
                           ORDER BY max_temperature DESC, device_id))::INT AS place,
       device_id, max_temperature, peak_at, event_count
FROM devices
QUALIFY place <= 3

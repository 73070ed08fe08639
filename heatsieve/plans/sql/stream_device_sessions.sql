-- uses: readings
WITH marked AS (
    SELECT *, coalesce(event_timestamp > INTERVAL 10 MINUTE + lag(event_timestamp)
                  OVER (PARTITION BY device_id ORDER BY event_timestamp), true) AS begins
    FROM readings
), numbered AS (
    SELECT *, sum(begins::INT) OVER (PARTITION BY device_id ORDER BY event_timestamp) AS session
    FROM marked
)
SELECT device_id, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM numbered
GROUP BY device_id, session

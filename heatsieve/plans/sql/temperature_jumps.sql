-- uses: archived_points
SELECT *, lag(event_timestamp) OVER in_order AS previous_at,
       lag(temperature) OVER in_order AS previous_temperature
FROM archived_points
WINDOW in_order AS (PARTITION BY device_id ORDER BY event_timestamp)
QUALIFY event_timestamp <= previous_at + INTERVAL 5 MINUTE
    AND round(abs(temperature - previous_temperature), 6) > 10

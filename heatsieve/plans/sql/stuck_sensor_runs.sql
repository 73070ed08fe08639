-- uses: archived_points
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_timestamp)
            - row_number() OVER (PARTITION BY device_id, temperature ORDER BY event_timestamp) AS run
    FROM archived_points
)
SELECT device_id, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at, temperature,
       count(*) AS point_count
FROM numbered
GROUP BY device_id, temperature, run
HAVING point_count >= 6

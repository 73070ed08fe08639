-- uses: slotted_readings
SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS reading_count,
       count(*) FILTER (event_timestamp < high_water - INTERVAL 10 MINUTE) AS behind_count,
       count(*) FILTER (window_end <= high_water - INTERVAL 10 MINUTE) AS dropped_count
FROM slotted_readings
GROUP BY ALL

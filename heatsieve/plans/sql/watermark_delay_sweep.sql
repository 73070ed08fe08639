-- uses: slotted_readings
WITH settings AS (
    SELECT delay_minutes, unnest([1, 5, 10]) AS window_minutes
    FROM (SELECT unnest([1, 5, 10, 30, 60]) AS delay_minutes)
), counted AS (
    SELECT *, (SELECT count(*) FROM slotted_readings) AS reading_count,
           (SELECT count(*) FROM slotted_readings
            WHERE time_bucket(to_minutes(window_minutes), event_timestamp)
                  + to_minutes(window_minutes + delay_minutes) <= high_water) AS dropped_count
    FROM settings
)
SELECT *, dropped_count / nullif(reading_count, 0) AS dropped_share FROM counted

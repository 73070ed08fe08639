-- uses: readings
-- What a compacted folder holds per date; its number of files is not fixed.
SELECT event_timestamp::DATE AS event_date, count(*) AS event_count,
       count(DISTINCT device_id) AS device_count,
       min(event_timestamp) AS first_at, max(event_timestamp) AS last_at
FROM readings
GROUP BY ALL

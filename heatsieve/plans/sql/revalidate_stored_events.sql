-- uses: judged_events
WITH judged AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS window_start,
           temperature BETWEEN -30 AND 85 AS passes
    FROM judged_events
    WHERE raw_message IS NULL AND [device_status, time_status, country_status] = ['ok', 'ok', 'ok']
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, device_id,
       avg(temperature) FILTER (passes) AS avg_temperature,
       count(*) FILTER (passes) AS event_count,
       count(*) FILTER (passes AND NOT is_reading) AS released_count,
       count(*) FILTER (is_reading AND NOT passes) AS withdrawn_count
FROM judged
GROUP BY window_start, device_id
HAVING event_count > 0

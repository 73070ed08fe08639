-- uses: archived_points
WITH matched AS (
    SELECT target.*, donor.temperature AS donated, donor.event_timestamp AS donated_at,
           target.event_timestamp <= donor.event_timestamp + INTERVAL 10 MINUTE AS is_recent
    FROM judged_events AS target
    ASOF LEFT JOIN archived_points AS donor
        ON target.device_id = donor.device_id AND target.event_timestamp >= donor.event_timestamp
    WHERE raw_message IS NULL AND temperature_status IN ('missing', 'sentinel')
        AND device_status = 'ok' AND time_status = 'ok' AND country_status = 'ok'
)
SELECT device_id, event_timestamp, country,
       CASE WHEN is_recent THEN donated END AS filled_temperature,
       CASE WHEN is_recent THEN donated_at END AS donor_at
FROM matched

-- uses: readings
WITH valid AS (
    SELECT *, max(event_timestamp) OVER (ORDER BY arrived_at::DATE
        GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark
    FROM readings
    WHERE strict_reason = 'valid'
), timely AS (
    SELECT * FROM valid WHERE watermark IS NULL OR window_end > watermark
)
SELECT 'valid_events' AS output_name, strict_reason AS validation_reason, count(*) AS row_count,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM valid GROUP BY strict_reason
UNION ALL
SELECT 'invalid_events', strict_reason, count(*), count(*), NULL
FROM judged_records WHERE strict_reason <> 'valid' GROUP BY strict_reason
UNION ALL
SELECT 'device_temp_agg', strict_reason, count(DISTINCT (window_start, device_id)), count(*),
       avg(temperature)
FROM timely GROUP BY strict_reason
UNION ALL
SELECT 'country_agg', strict_reason, count(DISTINCT (window_start, country)), count(*),
       avg(temperature)
FROM timely GROUP BY strict_reason

-- uses: judged_records
WITH counts AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
           strict_reason AS validation_reason, count(*) AS record_count
    FROM judged_records
    GROUP BY ALL
)
SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, validation_reason,
       record_count, record_count / sum(record_count) OVER (PARTITION BY window_start) AS record_share
FROM counts

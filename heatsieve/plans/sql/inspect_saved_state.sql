-- uses: readings
WITH stops AS (
    SELECT delivery_date, max(event_timestamp) - INTERVAL 10 MINUTE AS watermark
    FROM (SELECT DISTINCT arrived_at::DATE AS delivery_date FROM judged_records)
    JOIN readings ON arrived_at::DATE <= delivery_date
    GROUP BY ALL
)
SELECT delivery_date, window_start, window_end, device_id, avg(temperature) AS avg_temperature,
       count(*) AS event_count, date_trunc('millisecond', watermark) AS watermark_at
FROM stops JOIN readings ON arrived_at::DATE <= delivery_date AND window_end > watermark
GROUP BY ALL

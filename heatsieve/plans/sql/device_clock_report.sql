-- uses: readings
WITH compared AS (
    SELECT device_id, epoch_us(arrived_at) - epoch_us(event_timestamp) AS delay,
           event_timestamp < max(event_timestamp) OVER (PARTITION BY device_id ORDER BY arrived_at
               GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken
    FROM readings
)
SELECT device_id, count(*) AS event_count, min(delay) AS min_delay_us,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_us,
       max(delay) AS max_delay_us, count(*) FILTER (overtaken) AS out_of_order_count
FROM compared
GROUP BY device_id

-- uses: readings
-- Readings with the watermark that holds when the delivery of their date of arrival is processed.
WITH dated AS (
    SELECT *, arrived_at::DATE AS delivery_date FROM readings
)
SELECT *,
       max(event_timestamp) OVER (ORDER BY delivery_date
           GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS watermark,
       coalesce(window_end <= watermark, false) AS is_late
FROM dated

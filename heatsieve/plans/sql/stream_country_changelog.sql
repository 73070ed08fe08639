-- uses: delivered_readings
SELECT DISTINCT delivery_date, window_start, window_end, country,
       count(*) OVER so_far AS event_count, avg(temperature) OVER so_far AS avg_temperature
FROM delivered_readings
WHERE NOT is_late
WINDOW so_far AS (PARTITION BY window_start, country ORDER BY delivery_date)

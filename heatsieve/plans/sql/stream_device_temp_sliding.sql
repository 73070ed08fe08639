-- uses: readings
SELECT start AS window_start, start + INTERVAL 10 MINUTE AS window_end, device_id,
       avg(temperature) AS avg_temperature, count(*) AS event_count
FROM (SELECT *, unnest([window_start, window_start - INTERVAL 5 MINUTE]) AS start FROM readings)
GROUP BY ALL

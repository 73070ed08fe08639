-- uses: readings
SELECT window_start, window_end, country, count(*) AS event_count,
       avg(temperature) AS avg_temperature
FROM readings
GROUP BY ALL

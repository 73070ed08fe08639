-- uses: readings, country_codes
SELECT window_start, window_end, coalesce(code, 'unknown') AS country_code,
       count(*) AS event_count, avg(temperature) AS avg_temperature
FROM readings LEFT JOIN country_codes ON folded = lower(trim(country, ' '))
GROUP BY ALL

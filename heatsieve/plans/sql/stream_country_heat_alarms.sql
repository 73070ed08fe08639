-- uses: readings
WITH hours AS (
    SELECT country, date_trunc('hour', event_timestamp) + INTERVAL 1 HOUR AS window_end,
           CASE WHEN round(avg(temperature), 6) >= 30 THEN 'raised'
                WHEN round(avg(temperature), 6) <= 25 THEN 'cleared' END AS alarm,
           count(*) AS event_count, avg(temperature) AS avg_temperature,
           max(event_timestamp) AS latest
    FROM readings
    WHERE event_timestamp <= arrived_at + INTERVAL 10 MINUTE
    GROUP BY 1, 2
)
SELECT * EXCLUDE (latest) FROM hours
WHERE alarm IS NOT NULL
  AND window_end <= (SELECT max(latest) - INTERVAL 10 MINUTE FROM hours)
QUALIFY alarm <> lag(alarm, 1, 'cleared') OVER (PARTITION BY country ORDER BY window_end)

-- uses: archived_readings
WITH periods AS (
    SELECT *, date_trunc(grain, event_timestamp)::TIMESTAMP AS period_start
    FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM archived_readings)
)
SELECT grain, period_start, coalesce(country, '*') AS country, count(*) AS event_count,
       count(DISTINCT device_id) AS device_count, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM periods
GROUP BY grain, period_start, ROLLUP (periods.country)

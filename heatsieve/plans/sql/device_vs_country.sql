-- uses: readings
SELECT window_start, country, device_id, count(*) AS event_count,
       avg(temperature) AS avg_temperature, count(*) OVER peers AS peer_devices,
       sum(sum(temperature)) OVER peers / sum(count(*)) OVER peers AS peer_avg_temperature,
       avg_temperature - peer_avg_temperature AS deviation
FROM readings
GROUP BY window_start, country, device_id
WINDOW peers AS (PARTITION BY window_start, country
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)

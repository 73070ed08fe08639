-- uses: readings, archived_readings
WITH placed AS (
    SELECT device_id, temperature, date_trunc('hour', event_timestamp) AS hour_start,
           event_timestamp < (SELECT max(arrived_at::DATE) - 7 FROM judged_records) AS expired
    FROM (SELECT * FROM archived_readings UNION ALL BY NAME SELECT * FROM readings)
)
SELECT hour_start, device_id, if(expired, 'summary', 'readings') AS stored_as,
       count(*) AS event_count, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS avg_temperature
FROM placed
GROUP BY ALL

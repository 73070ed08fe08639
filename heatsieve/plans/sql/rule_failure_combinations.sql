-- uses: judged_records
SELECT coalesce(device_status, 'missing') AS device_status,
       coalesce(time_status, 'missing') AS time_status,
       coalesce(temperature_status, 'missing') AS temperature_status,
       coalesce(country_status, 'missing') AS country_status,
       count(*) AS record_count
FROM judged_records
GROUP BY 1, 2, 3, 4

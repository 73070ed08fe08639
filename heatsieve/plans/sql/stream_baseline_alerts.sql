-- uses: readings, archived_readings
WITH baselines AS (
    SELECT device_id, avg(temperature) AS baseline_mean, stddev_samp(temperature) AS baseline_stddev
    FROM archived_readings
    GROUP BY device_id
    HAVING count(*) >= 30
)
SELECT msg_partition, msg_offset, device_id, event_timestamp, temperature,
       baseline_mean, baseline_stddev
FROM readings JOIN baselines USING (device_id)
WHERE abs(temperature - baseline_mean) > 3 * baseline_stddev + 0.000001

-- uses: delivered_readings
SELECT msg_partition, msg_offset, device_id, event_timestamp, temperature, country, window_end,
       date_trunc('millisecond', watermark) AS watermark_at
FROM delivered_readings
WHERE is_late

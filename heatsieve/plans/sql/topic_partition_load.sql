-- uses: decoded_records
WITH sized AS (
    SELECT msg_partition, date_trunc('hour', arrived_at) AS arrival_hour,
           coalesce(octet_length(msg_value), 0) AS size,
           count(*) OVER (PARTITION BY arrival_hour) AS in_hour,
           count(*) OVER (PARTITION BY msg_partition, time_bucket(INTERVAL 15 SECOND, arrived_at))
               AS in_slot
    FROM decoded_records
)
SELECT msg_partition, arrival_hour, count(*) AS record_count, sum(size)::BIGINT AS byte_count,
       max(size) AS max_bytes, max(in_slot) AS peak_records, count(*) / max(in_hour) AS hour_share
FROM sized
GROUP BY ALL

-- uses: decoded_records
SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, msg_offset - first_missing AS missing_count,
       lag(arrived_at) OVER in_order AS before_at, arrived_at AS after_at
FROM decoded_records
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing_count > 0

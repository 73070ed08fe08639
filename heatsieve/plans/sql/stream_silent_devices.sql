-- uses: readings
SELECT device_id, arrived_at AS silent_since,
       lead(arrived_at) OVER (PARTITION BY device_id ORDER BY arrived_at) AS resumed_at
FROM readings
QUALIFY coalesce(resumed_at, max(arrived_at) OVER ()) > arrived_at + INTERVAL 60 MINUTE

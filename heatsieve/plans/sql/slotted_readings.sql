-- uses: readings
-- Readings with the greatest event time among those that arrived in earlier 15-second slots.
SELECT *, max(event_timestamp) OVER (ORDER BY time_bucket(INTERVAL 15 SECOND, arrived_at)
              GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_water
FROM readings

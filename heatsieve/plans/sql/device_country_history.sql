-- uses: archived_readings, country_codes
WITH changes AS (
    SELECT device_id, min(code) AS country_code, event_timestamp AS valid_from
    FROM archived_readings JOIN country_codes ON folded = lower(trim(country, ' '))
    GROUP BY device_id, event_timestamp
    QUALIFY country_code IS DISTINCT FROM
        lag(country_code) OVER (PARTITION BY device_id ORDER BY event_timestamp)
)
SELECT *, lead(valid_from) OVER (PARTITION BY device_id ORDER BY valid_from) AS valid_to
FROM changes

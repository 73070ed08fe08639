-- uses: country_5m
SELECT * FROM country_5m
WHERE window_end <= (SELECT max(event_timestamp) - INTERVAL 10 MINUTE FROM readings)

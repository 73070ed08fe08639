-- uses: readings
SELECT country,
       country IN ('FR', 'USA', 'France', 'france', 'United States', 'Germany', 'Germnay') AS allowed,
       count(*) AS event_count, count(DISTINCT device_id) AS device_count
FROM readings
GROUP BY country

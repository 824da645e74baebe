-- Each sensor's sessions once all records have arrived.
-- uses: typed_readings
SELECT sensor_id, min(event_time) AS first_time, max(event_time) AS last_time, count(*) AS readings
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY event_time) AS session
    FROM (
        SELECT sensor_id, event_time,
            event_time > lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) + INTERVAL 2 HOURS
                AS opens
        FROM typed_readings
        WHERE usable AND sensor_id IS NOT NULL
    )
)
GROUP BY sensor_id, session

-- The long runs of one value in each sensor's readings of a measure.
-- uses: typed_readings
SELECT sensor_id, measure, min(event_time) AS run_start, max(event_time) AS run_end,
    reading AS stuck_value, count(*) AS readings
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY sensor_id, measure ORDER BY event_time, source_file, pos)
        - row_number() OVER (PARTITION BY sensor_id, measure, reading ORDER BY event_time, source_file, pos)
            AS run
    FROM typed_readings
    WHERE usable AND sensor_id IS NOT NULL
)
GROUP BY sensor_id, measure, reading, run
HAVING count(DISTINCT event_time) >= 6 AND run_end >= run_start + INTERVAL 3 HOURS

-- The gaps of more than two hours between a sensor's times and the ends of the archive week.
-- uses: typed_readings
WITH times AS (
    SELECT sensor_id, event_time FROM typed_readings
    WHERE usable AND event_time BETWEEN TIMESTAMP '2025-10-20' AND TIMESTAMP '2025-10-27'
    UNION
    SELECT sensor_id, unnest([TIMESTAMP '2025-10-20', TIMESTAMP '2025-10-27']) FROM env_readings
)
SELECT sensor_id,
    lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
    event_time AS gap_end,
    date_diff('microsecond', gap_start, gap_end) / 1e6 AS gap_seconds,
    gap_end = TIMESTAMP '2025-10-27' AS open_ended
FROM times
WHERE sensor_id IS NOT NULL
QUALIFY gap_seconds > 7200

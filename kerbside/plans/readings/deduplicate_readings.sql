-- The last delivered reading per sensor, time and measure.
-- uses: typed_readings
SELECT sensor_id, event_time, measure, reading, source_file, pos,
    count(*) OVER copies - 1 AS surplus,
    count(DISTINCT reading) OVER copies > 1 AS revised
FROM typed_readings
WHERE usable AND sensor_id IS NOT NULL
WINDOW copies AS (PARTITION BY sensor_id, event_time, measure)
QUALIFY row_number() OVER (copies ORDER BY source_file DESC, pos DESC) = 1

-- The hourly means of each two sensors in one box, compared over their shared hours.
-- uses: boxed_readings
WITH means AS (
    SELECT site_id, measure, sensor_id, datetime, avg(reading) AS mean
    FROM boxed_readings WHERE usable GROUP BY ALL
)
SELECT site_id, measure, a.sensor_id AS sensor_a, b.sensor_id AS sensor_b,
    count(*) AS shared_hours, avg(a.mean) AS mean_a, avg(b.mean) AS mean_b,
    avg(abs(a.mean - b.mean)) AS mean_abs_difference
FROM means a JOIN means b USING (site_id, measure, datetime)
WHERE a.sensor_id < b.sensor_id
GROUP BY ALL
HAVING shared_hours >= 12

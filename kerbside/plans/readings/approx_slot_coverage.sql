-- The distinct ten-second slots with a reading, by day and for the archive week.
-- uses: boxed_readings
SELECT site_id, measure, coalesce(day::VARCHAR, 'week') AS period,
    count(*) AS readings,
    count(DISTINCT time_bucket(INTERVAL 10 SECONDS, event_time)) AS slots,
    slots / if(day IS NULL, 60480, 8640) AS coverage
FROM (SELECT *, event_time::DATE AS day FROM boxed_readings)
WHERE usable AND day BETWEEN DATE '2025-10-20' AND DATE '2025-10-26'
GROUP BY site_id, measure, ROLLUP (day)

-- The usable readings of each site.
-- uses: boxed_readings
SELECT site_id, source_file, pos, sensor_id, event_time, measure, reading
FROM boxed_readings
WHERE usable

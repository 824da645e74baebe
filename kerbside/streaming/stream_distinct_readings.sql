-- The distinct readings once all records have arrived.
-- uses: typed_readings
SELECT DISTINCT sensor_id, event_time, measure, reading
FROM typed_readings
WHERE usable AND sensor_id IS NOT NULL

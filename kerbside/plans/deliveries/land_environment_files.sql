-- The typed records of all environment files.
-- uses: delivered_readings
SELECT feed_id, file_name, pos, sensor_id, event_time, param, reading, is_nan, lat, lon
FROM delivered_readings

-- The typed records of all traffic files.
-- uses: delivered_samples
SELECT feed_id, file_name, pos, event_time, location_name, zone_id, vehicle_type, counter_value,
    speed, speed_is_nan
FROM delivered_samples

-- The positive car increments once all samples have arrived.
-- uses: car_increments
SELECT source_file, pos, location_name, zone_id, event_time, increment, is_reset, speed
FROM car_increments
WHERE increment > 0

-- The increment of every car sample.
-- uses: car_increments
SELECT source_file, pos, location_name, zone_id, event_time, counter_value, previous_value,
    increment, is_reset
FROM car_increments

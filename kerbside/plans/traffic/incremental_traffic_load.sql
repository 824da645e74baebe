-- Hourly totals per crossing and lane, from one pass over all files.
-- uses: car_increments
SELECT location_name, zone_id, datetime, count(*) AS samples, sum(cars)::BIGINT AS cars,
    last(counter_value ORDER BY source_file, pos) AS last_counter_value
FROM car_increments
GROUP BY ALL

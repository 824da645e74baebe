-- Hourly cars per crossing in file order and in time order.
-- uses: car_increments
SELECT location_name, datetime,
    sum(cars)::BIGINT AS cars_file_order,
    sum(greatest(0, if(counter_value < earlier, counter_value, counter_value - earlier)))::BIGINT
        AS cars_time_order,
    cars_file_order - cars_time_order AS excess_cars
FROM (
    SELECT *, lag(counter_value) OVER (
        PARTITION BY location_name, zone_id ORDER BY event_time, source_file, pos
    ) AS earlier
    FROM car_increments
)
GROUP BY location_name, datetime

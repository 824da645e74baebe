-- NO2, PM10 and cars per site and quarter hour.
-- uses: boxed_readings, site_car_increments
WITH file_means AS (
    SELECT site_id, time_bucket(INTERVAL 15 MINUTES, event_time) AS slot_start, measure, source_file,
        bool_or(usable) AS has_usable,
        CASE WHEN NOT bool_or(is_nan) THEN avg(reading) END AS file_mean
    FROM boxed_readings WHERE measure IN ('NO2', 'PM10') GROUP BY ALL
), environment AS (
    SELECT site_id, slot_start,
        avg(file_mean) FILTER (measure = 'NO2') AS "NO2",
        avg(file_mean) FILTER (measure = 'PM10') AS "PM10"
    FROM file_means GROUP BY ALL HAVING bool_or(has_usable)
), traffic AS (
    SELECT site_id, time_bucket(INTERVAL 15 MINUTES, event_time) AS slot_start, sum(cars)::BIGINT AS cars
    FROM site_car_increments SEMI JOIN sites USING (site_id) GROUP BY ALL
)
SELECT * FROM environment FULL JOIN traffic USING (site_id, slot_start)

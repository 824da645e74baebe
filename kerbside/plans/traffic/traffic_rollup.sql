-- Cars and their weighted speed at four levels of detail.
-- uses: car_increments
SELECT
    CASE grouping(location_name, day, zone_id)
        WHEN 0 THEN 'zone_day' WHEN 1 THEN 'crossing_day' WHEN 3 THEN 'crossing' ELSE 'all'
    END AS level,
    location_name, zone_id, day,
    sum(increment)::BIGINT AS cars,
    sum(increment * speed) / sum(increment) FILTER (speed IS NOT NULL) AS avg_speed
FROM (SELECT *, event_time::DATE AS day FROM car_increments WHERE increment > 0)
GROUP BY ROLLUP (location_name, day, zone_id)
HAVING count(*) > 0

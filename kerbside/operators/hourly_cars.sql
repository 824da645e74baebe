-- Cars and their weighted speed for every site and hour with a car sample.
-- uses: site_car_increments
SELECT site_id, datetime,
    sum(cars)::BIGINT AS traffic_pkw_total,
    CASE WHEN NOT bool_or(cars > 0 AND speed_is_nan)
         THEN sum(cars * speed) / nullif(sum(cars) FILTER (speed IS NOT NULL), 0)
    END AS traffic_pkw_avg_speed
FROM site_car_increments
GROUP BY ALL

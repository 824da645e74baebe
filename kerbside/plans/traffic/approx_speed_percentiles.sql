-- The least speeds that half and 85% of each crossing's cars do not exceed.
-- uses: car_increments
SELECT location_name, total::BIGINT AS cars,
    min(speed) FILTER (reached >= total * 0.5::DOUBLE) AS v50,
    min(speed) FILTER (reached >= total * 0.85::DOUBLE) AS v85
FROM (
    SELECT location_name, speed,
        sum(cars) OVER (PARTITION BY location_name ORDER BY speed) AS reached,
        sum(cars) OVER (PARTITION BY location_name) AS total
    FROM car_increments
    WHERE cars > 0 AND speed IS NOT NULL
)
GROUP BY location_name, total

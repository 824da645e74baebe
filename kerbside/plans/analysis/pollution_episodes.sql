-- Runs of three or more consecutive hours with NO2 above 40.
-- uses: present_values
SELECT site_id, min(hour_start) AS first_hour, max(hour_start) AS last_hour, count(*) AS hours,
    max(value) AS peak_no2, avg(value) AS mean_no2, sum(cars)::BIGINT AS cars
FROM (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY site_id ORDER BY hour_start)) AS episode
    FROM present_values
    WHERE measure = 'NO2' AND value > 40
)
GROUP BY site_id, episode
HAVING hours >= 3

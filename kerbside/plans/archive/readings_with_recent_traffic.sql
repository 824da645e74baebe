-- Each NO2 reading with the cars of the half hour before it, and the latest sample time.
-- uses: boxed_readings, site_car_increments
WITH running AS (
    SELECT DISTINCT site_id, event_time, sum(cars) OVER (PARTITION BY site_id ORDER BY event_time) AS total
    FROM site_car_increments
)
SELECT r.site_id, source_file, pos, r.event_time, reading AS "NO2",
    (coalesce(latest.total, 0) - coalesce(expired.total, 0))::BIGINT AS recent_cars,
    latest.event_time AS last_sample_time
FROM (FROM boxed_readings WHERE usable AND measure = 'NO2') r
ASOF LEFT JOIN running latest ON r.site_id = latest.site_id AND r.event_time >= latest.event_time
ASOF LEFT JOIN running expired
    ON r.site_id = expired.site_id AND r.event_time - INTERVAL 30 MINUTES >= expired.event_time

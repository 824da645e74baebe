-- The site hours of the archive week without cars, and how many crossings reported in them.
-- uses: site_car_increments, archive_hours
SELECT site_id, datetime, listed_crossings,
    count(DISTINCT location_name) AS reporting_crossings,
    CASE WHEN listed_crossings = 0 THEN 'no_crossing'
         WHEN reporting_crossings = 0 THEN 'silent'
         WHEN reporting_crossings < listed_crossings THEN 'partly_silent'
         ELSE 'quiet'
    END AS cause
FROM (
    FROM archive_hours, (
        SELECT site_id, count(DISTINCT location_name) AS listed_crossings
        FROM sites LEFT JOIN site_crossings USING (site_id) GROUP BY ALL
    )
) LEFT JOIN site_car_increments USING (site_id, datetime)
GROUP BY site_id, datetime, listed_crossings
HAVING count(*) FILTER (increment > 0) = 0

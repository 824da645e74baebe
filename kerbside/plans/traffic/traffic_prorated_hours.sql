-- Increments spread over the hours of the archive week that their intervals cover.
-- uses: car_increments, archive_hours
SELECT location_name, datetime, sum(share) AS cars
FROM (
    SELECT location_name, h.datetime,
        cars::DOUBLE * date_diff(
            'microsecond',
            greatest(previous_time, h.datetime),
            least(event_time, h.datetime + INTERVAL 1 HOUR)
        ) / date_diff('microsecond', previous_time, event_time) AS share
    FROM car_increments
    JOIN archive_hours h ON h.datetime < event_time AND previous_time < h.datetime + INTERVAL 1 HOUR
    WHERE cars > 0 AND previous_time < event_time
    UNION ALL
    SELECT location_name, datetime, cars
    FROM car_increments JOIN archive_hours USING (datetime)
    WHERE cars > 0 AND previous_time >= event_time
)
GROUP BY ALL

-- Measures, cars and speed for every site and hour of the archive week.
-- uses: hourly_measures, hourly_cars, archive_hours
SELECT site_id, datetime, "CO", "NO", "NO2", "O3", "PM10", "PM100", "PM25", "TA", "RH", "PA",
    coalesce(traffic_pkw_total, 0) AS traffic_pkw_total,
    round_even(round(traffic_pkw_avg_speed * 1e6, 6), 0) / 1e6 AS traffic_pkw_avg_speed
FROM (FROM sites, archive_hours)
LEFT JOIN hourly_measures USING (site_id, datetime)
LEFT JOIN hourly_cars USING (site_id, datetime)

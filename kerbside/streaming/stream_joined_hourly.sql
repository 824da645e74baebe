-- The hours with both a pollutant and a car sample once both streams have arrived.
-- uses: hourly_measures, hourly_cars
SELECT site_id, datetime, "NO2", "PM10", traffic_pkw_total, traffic_pkw_avg_speed
FROM hourly_measures JOIN hourly_cars USING (site_id, datetime)
WHERE "NO2" IS NOT NULL OR "PM10" IS NOT NULL

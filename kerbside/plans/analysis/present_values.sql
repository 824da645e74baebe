-- One row per present value of a measure in the published table, with that hour's cars.
-- uses: export_hourly_csv
SELECT site_id, datetime AS hour_start, traffic_pkw_total AS cars, measure, value
FROM export_hourly_csv
UNPIVOT (value FOR measure IN ("CO", "NO", "NO2", "O3", "PM10", "PM100", "PM25", "TA", "RH", "PA"))

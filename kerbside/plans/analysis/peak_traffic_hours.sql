-- The ten hours with the most cars at each site.
-- uses: export_hourly_csv
SELECT site_id,
    (row_number() OVER (site ORDER BY traffic_pkw_total DESC NULLS LAST, datetime))::INTEGER AS place,
    datetime AS hour_start, traffic_pkw_total, traffic_pkw_avg_speed,
    "NO2" AS val_no2, "PM10" AS val_pm10, avg("NO2") OVER site AS site_mean_no2
FROM export_hourly_csv
WINDOW site AS (PARTITION BY site_id)
QUALIFY place <= 10 AND traffic_pkw_total IS NOT NULL

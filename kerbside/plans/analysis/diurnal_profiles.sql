-- Means per site, day type and hour of the day.
-- uses: export_hourly_csv
SELECT site_id, if(isodow(datetime) >= 6, 'weekend', 'weekday') AS day_type,
    hour(datetime)::INTEGER AS hour_of_day,
    count(*) AS hours,
    avg(traffic_pkw_total) AS mean_cars,
    sum(traffic_pkw_total * traffic_pkw_avg_speed) FILTER (traffic_pkw_total > 0)
        / sum(traffic_pkw_total) FILTER (traffic_pkw_total > 0 AND traffic_pkw_avg_speed IS NOT NULL)
        AS mean_speed,
    avg("NO2") AS mean_no2, avg("O3") AS mean_o3, avg("PM10") AS mean_pm10
FROM export_hourly_csv
GROUP BY ALL

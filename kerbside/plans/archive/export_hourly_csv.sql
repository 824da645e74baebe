-- The published table under the names of the CSV header, with missing values as null.
SELECT site_id, hour_start AS datetime,
    CASE WHEN isfinite(val_co) THEN val_co END AS "CO",
    CASE WHEN isfinite(val_no) THEN val_no END AS "NO",
    CASE WHEN isfinite(val_no2) THEN val_no2 END AS "NO2",
    CASE WHEN isfinite(val_o3) THEN val_o3 END AS "O3",
    CASE WHEN isfinite(val_pm10) THEN val_pm10 END AS "PM10",
    CASE WHEN isfinite(val_pm100) THEN val_pm100 END AS "PM100",
    CASE WHEN isfinite(val_pm25) THEN val_pm25 END AS "PM25",
    CASE WHEN isfinite(val_ta) THEN val_ta END AS "TA",
    CASE WHEN isfinite(val_rh) THEN val_rh END AS "RH",
    CASE WHEN isfinite(val_pa) THEN val_pa END AS "PA",
    traffic_pkw_total,
    CASE WHEN isfinite(traffic_pkw_avg_speed) THEN traffic_pkw_avg_speed END AS traffic_pkw_avg_speed
FROM site_hours

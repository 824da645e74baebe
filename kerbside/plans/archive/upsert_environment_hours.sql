-- The published table with the new hourly means merged in.
-- uses: export_hourly_csv, hourly_measures
SELECT site_id, datetime AS hour_start,
    coalesce(fresh."CO", published."CO") AS val_co,
    coalesce(fresh."NO", published."NO") AS val_no,
    coalesce(fresh."NO2", published."NO2") AS val_no2,
    coalesce(fresh."O3", published."O3") AS val_o3,
    coalesce(fresh."PM10", published."PM10") AS val_pm10,
    coalesce(fresh."PM100", published."PM100") AS val_pm100,
    coalesce(fresh."PM25", published."PM25") AS val_pm25,
    coalesce(fresh."TA", published."TA") AS val_ta,
    coalesce(fresh."RH", published."RH") AS val_rh,
    coalesce(fresh."PA", published."PA") AS val_pa,
    traffic_pkw_total, traffic_pkw_avg_speed,
    CASE WHEN fresh.site_id IS NULL THEN 'kept'
         WHEN published.site_id IS NULL THEN 'inserted'
         ELSE 'updated'
    END AS action
FROM export_hourly_csv published FULL JOIN hourly_measures fresh USING (site_id, datetime)

-- The correlation of NO2 with the cars of up to six hours earlier.
SELECT *,
    pearson IS NOT NULL AND row_number() OVER (
        PARTITION BY site_id ORDER BY round(pearson, 9) DESC NULLS LAST, lag_hours
    ) = 1 AS is_best
FROM (
    SELECT air.site_id, lag_hours::INTEGER AS lag_hours, count(*) AS pairs,
        CASE WHEN count(DISTINCT air.val_no2) > 1 AND count(DISTINCT street.traffic_pkw_total) > 1
             THEN corr(air.val_no2, street.traffic_pkw_total)
        END AS pearson
    FROM (FROM site_hours, range(7) lags(lag_hours)) air
    JOIN site_hours street
        ON street.site_id = air.site_id AND street.hour_start = air.hour_start - to_hours(lag_hours)
    WHERE isfinite(air.val_no2) AND street.traffic_pkw_total IS NOT NULL
    GROUP BY ALL
    HAVING pairs >= 24
)

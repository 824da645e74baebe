-- The extent and the nulls of every published week of every site.
-- uses: export_hourly_csv
SELECT site_id, date_trunc('week', datetime)::DATE AS week_start,
    count(*) AS row_count, min(datetime) AS first_hour, max(datetime) AS last_hour,
    count(*) - count("CO") AS "CO_nulls",
    count(*) - count("NO") AS "NO_nulls",
    count(*) - count("NO2") AS "NO2_nulls",
    count(*) - count("O3") AS "O3_nulls",
    count(*) - count("PM10") AS "PM10_nulls",
    count(*) - count("PM100") AS "PM100_nulls",
    count(*) - count("PM25") AS "PM25_nulls",
    count(*) - count("TA") AS "TA_nulls",
    count(*) - count("RH") AS "RH_nulls",
    count(*) - count("PA") AS "PA_nulls",
    count(*) - count(traffic_pkw_total) AS traffic_pkw_total_nulls,
    count(*) - count(traffic_pkw_avg_speed) AS traffic_pkw_avg_speed_nulls,
    count(*) = 168 AS complete
FROM export_hourly_csv
GROUP BY ALL

-- The mean of file means of each measure, for every site and hour that has at least one.
-- uses: hourly_file_means
SELECT site_id, datetime,
    avg(file_mean) FILTER (measure = 'CO') AS "CO",
    avg(file_mean) FILTER (measure = 'NO') AS "NO",
    avg(file_mean) FILTER (measure = 'NO2') AS "NO2",
    avg(file_mean) FILTER (measure = 'O3') AS "O3",
    avg(file_mean) FILTER (measure = 'PM10') AS "PM10",
    avg(file_mean) FILTER (measure = 'PM100') AS "PM100",
    avg(file_mean) FILTER (measure = 'PM25') AS "PM25",
    avg(file_mean) FILTER (measure = 'TA') AS "TA",
    avg(file_mean) FILTER (measure = 'RH') AS "RH",
    avg(file_mean) FILTER (measure = 'PA') AS "PA"
FROM hourly_file_means
WHERE file_mean IS NOT NULL
GROUP BY ALL

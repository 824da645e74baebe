-- The mean of file means of each measure, for every hour of every successful run.
-- uses: week_run_status, kept_readings
WITH file_means AS (
    SELECT site_id, week_start, datetime, measure, file_name,
        CASE WHEN NOT bool_or(is_nan) THEN avg(reading) END AS file_mean
    FROM kept_readings
    GROUP BY ALL
), grid AS (
    SELECT site_id, week_start, week_start + to_hours(range) AS datetime
    FROM week_run_status, range(168)
    WHERE job = 'environment' AND status = 'ok'
)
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
FROM grid LEFT JOIN file_means USING (site_id, week_start, datetime)
GROUP BY ALL

-- The mean of file means per site, hour and measure once all files have arrived.
-- uses: kept_readings
SELECT site_id, datetime, measure, count(*) AS files, avg(file_mean) AS hourly_mean
FROM (
    SELECT site_id, datetime, measure, file_name, avg(reading) AS file_mean
    FROM kept_readings
    WHERE datetime IS NOT NULL
    GROUP BY ALL
    HAVING count(reading) > 0 AND NOT bool_or(is_nan)
)
GROUP BY ALL

-- Both means of every hour that is split over files.
-- uses: boxed_readings, hourly_file_means
SELECT site_id, datetime, measure, files, voided_files, readings, pooled_mean, mean_of_file_means
FROM (
    SELECT site_id, datetime, measure, count(*) AS files,
        count(*) - count(file_mean) AS voided_files, avg(file_mean) AS mean_of_file_means
    FROM hourly_file_means GROUP BY ALL
) JOIN (
    SELECT site_id, datetime, measure, count(reading) AS readings, avg(reading) AS pooled_mean
    FROM boxed_readings GROUP BY ALL
) USING (site_id, datetime, measure)
WHERE files >= 2

-- The mean per site, hour, measure and file; a NaN reading voids it.
-- uses: boxed_readings
SELECT site_id, datetime, measure, source_file,
    CASE WHEN NOT bool_or(is_nan) THEN avg(reading) END AS file_mean
FROM boxed_readings
GROUP BY ALL

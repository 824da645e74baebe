-- The hours of the archive week without a value, per site and measure.
-- uses: hourly_file_means, archive_hours
WITH marked AS (
    SELECT site_id, measure, datetime, covered,
        count(covered) OVER (PARTITION BY site_id, measure ORDER BY datetime) AS stretch
    FROM (
        FROM sites, archive_hours,
            unnest(['CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA']) measures(measure)
    ) LEFT JOIN (
        SELECT DISTINCT site_id, measure, datetime, datetime AS covered
        FROM hourly_file_means WHERE file_mean IS NOT NULL
    ) USING (site_id, measure, datetime)
), stretches AS (
    SELECT site_id, measure, stretch, count(*) - count(covered) AS gap, min(covered) AS covered
    FROM marked GROUP BY ALL
)
SELECT site_id, measure, sum(gap)::BIGINT AS null_hours, max(gap) AS longest_gap_hours,
    min(covered) AS first_hour, max(covered) AS last_hour
FROM stretches
GROUP BY ALL

-- Daily means, peaks and highest eight-hour means.
-- uses: present_values
WITH days AS (
    SELECT site_id, hour_start::DATE AS day, measure, count(*) AS hours,
        CASE WHEN count(*) >= 18 THEN avg(value) END AS daily_mean,
        max(value) AS peak_value,
        first(hour_start ORDER BY value DESC, hour_start) AS peak_hour
    FROM present_values
    WHERE measure NOT IN ('TA', 'RH', 'PA')
    GROUP BY ALL
), running AS (
    SELECT site_id, day, measure,
        CASE WHEN count(value) OVER recent >= 6 THEN avg(value) OVER recent END AS mean
    FROM (SELECT site_id, day, measure, day + to_hours(range) AS hour_start FROM days, range(24))
    LEFT JOIN present_values USING (site_id, measure, hour_start)
    WINDOW recent AS (PARTITION BY site_id, measure ORDER BY hour_start RANGE INTERVAL 7 HOURS PRECEDING)
)
SELECT *
FROM days JOIN (SELECT site_id, day, measure, max(mean) AS max_8h_mean FROM running GROUP BY ALL)
USING (site_id, day, measure)

-- The September and December mean of each study's columns.
-- uses: sheet_cells, dated_sheet_rows
WITH hours AS (
    SELECT c.study_id, c.week_start, name AS column_name, datetime, avg(number) AS value
    FROM sheet_cells c JOIN dated_sheet_rows USING (sheet_id, row_no)
    WHERE in_week AND is_first_of_name AND CASE c.kind
        WHEN 'environment' THEN name IN ('CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA')
        WHEN 'traffic' THEN name IN ('traffic_pkw_total', 'traffic_pkw_avg_speed')
    END
    GROUP BY ALL
)
SELECT study_id, column_name,
    count(value) FILTER (week_start = DATE '2025-09-08') AS september_hours,
    count(value) FILTER (week_start = DATE '2025-12-06') AS december_hours,
    avg(value) FILTER (week_start = DATE '2025-09-08') AS september_mean,
    avg(value) FILTER (week_start = DATE '2025-12-06') AS december_mean,
    december_mean / nullif(september_mean, 0) AS ratio
FROM hours
GROUP BY study_id, column_name
HAVING september_hours > 0 AND december_hours > 0

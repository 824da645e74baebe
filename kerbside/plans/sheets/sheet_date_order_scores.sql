-- Both date orders' scores for every sheet.
-- uses: sheet_times
SELECT sheet_id,
    CASE WHEN count(day_first) = 0 THEN -10000 ELSE count(day_first) + 10 * count(*) FILTER (
        day_first BETWEEN s.week_start AND s.week_start + INTERVAL 167 HOURS
    ) END AS day_first_score,
    CASE WHEN count(month_first) = 0 THEN -10000 ELSE count(month_first) + 10 * count(*) FILTER (
        month_first BETWEEN s.week_start AND s.week_start + INTERVAL 167 HOURS
    ) END AS month_first_score,
    if(day_first_score >= month_first_score, 'day_first', 'month_first') AS best_order,
    count(row_no) - if(best_order = 'day_first', count(day_first), count(month_first)) AS unread_rows
FROM hourly_sheets s LEFT JOIN sheet_times USING (sheet_id)
GROUP BY sheet_id

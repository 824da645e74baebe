-- Every hour of the December week for each successful traffic run.
-- uses: week_run_status, busy_hours
SELECT site_id, datetime,
    coalesce(traffic_pkw_total, 0) AS traffic_pkw_total,
    round_even(round(traffic_pkw_avg_speed * 1e6, 6), 0) / 1e6 AS traffic_pkw_avg_speed
FROM (
    SELECT site_id, week_start, week_start + to_hours(range) AS datetime
    FROM week_run_status, range(168)
    WHERE job = 'traffic' AND status = 'ok' AND week_start = DATE '2025-12-06'
) LEFT JOIN busy_hours USING (site_id, week_start, datetime)

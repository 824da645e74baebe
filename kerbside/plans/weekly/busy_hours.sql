-- Cars and their weighted speed for each hour with traffic of every successful run.
-- uses: week_run_status, kept_samples
SELECT site_id, week_start, date_trunc('hour', event_time) AS datetime,
    sum(increment)::BIGINT AS traffic_pkw_total,
    CASE WHEN NOT bool_or(speed_is_nan)
         THEN sum(increment * speed) / sum(increment) FILTER (speed IS NOT NULL)
    END AS traffic_pkw_avg_speed
FROM kept_samples
SEMI JOIN (FROM week_run_status WHERE status = 'ok') USING (site_id, week_start, job)
WHERE increment > 0
GROUP BY ALL

-- What the file of each successful environment, traffic and join job holds.
-- uses: week_run_status, environment_week_hourly, traffic_week_sparse, traffic_week_dense
-- uses: september_week_end_to_end, december_week_end_to_end
WITH succeeded AS (
    SELECT site_id, week_start, job AS kind, max(received_at) AS ready_at
    FROM (SELECT site_id, week_start, job FROM week_run_status WHERE status = 'ok')
    JOIN sites USING (site_id)
    JOIN expected_files USING (week_start, job)
    JOIN delivery_files USING (feed_id, file_name)
    GROUP BY ALL
), lines AS (
    SELECT *, 'environment' AS kind, 10 AS cells,
        if(datetime < DATE '2025-12-06', DATE '2025-09-08', DATE '2025-12-06') AS week_start
    FROM environment_week_hourly
    UNION ALL BY NAME
    SELECT *, 'traffic' AS kind, 2 AS cells, DATE '2025-09-08' AS week_start FROM traffic_week_sparse
    UNION ALL BY NAME
    SELECT *, 'traffic' AS kind, 2 AS cells, DATE '2025-12-06' AS week_start FROM traffic_week_dense
    UNION ALL BY NAME
    SELECT *, 'joined' AS kind, 12 AS cells, DATE '2025-09-08' AS week_start FROM september_week_end_to_end
    UNION ALL BY NAME
    SELECT *, 'joined' AS kind, 12 AS cells, DATE '2025-12-06' AS week_start FROM december_week_end_to_end
), jobs AS (
    FROM succeeded
    UNION ALL
    SELECT site_id, week_start, 'joined', max(ready_at)
    FROM succeeded SEMI JOIN (FROM lines WHERE kind = 'joined') USING (site_id, week_start)
    GROUP BY ALL
)
SELECT site_id, week_start, kind,
    site_id || '_' || kind || '_hourly_' || week_start || '_bis_' || (week_start + 6) || '.csv' AS file_name,
    ready_at,
    count(datetime) AS data_rows,
    coalesce(sum(cells - list_count([
        "CO", "NO", "NO2", "O3", "PM10", "PM100", "PM25", "TA", "RH", "PA",
        traffic_pkw_total, traffic_pkw_avg_speed
    ])), 0)::BIGINT AS empty_cells,
    min(datetime) AS first_hour,
    max(datetime) AS last_hour,
    sum(traffic_pkw_total)::BIGINT AS cars
FROM jobs LEFT JOIN lines USING (site_id, week_start, kind)
GROUP BY ALL

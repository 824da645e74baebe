-- The failed frame checks of both sheets of every study and week.
-- uses: sheet_frame_checks
WITH findings AS (
    SELECT study_id, week_start, kind, check_name, observed,
        list_position(['has_datetime', 'not_empty', 'row_count', 'unread_dates', 'surplus_rows',
                       'first_hour', 'last_hour'], check_name) AS place,
        kind || ': ' || CASE
            WHEN sheet_id IS NULL THEN 'file is absent'
            WHEN NOT passed
            THEN check_name || ' is ' || coalesce(observed::VARCHAR, 'unknown') || ', expected ' || expected
        END AS failure
    FROM (
        SELECT DISTINCT study_id, week_start, unnest(['environment', 'traffic']) AS kind
        FROM hourly_sheets s WHERE s.kind IN ('environment', 'traffic')
    )
    LEFT JOIN hourly_sheets USING (study_id, week_start, kind)
    LEFT JOIN sheet_frame_checks USING (sheet_id)
)
SELECT study_id, week_start,
    if(count(failure) = 0, 'ok', 'failed') AS status,
    coalesce(list(failure ORDER BY kind, place) FILTER (failure IS NOT NULL), []) AS failures,
    max(observed) FILTER (kind = 'environment' AND check_name = 'row_count') AS environment_rows,
    max(observed) FILTER (kind = 'traffic' AND check_name = 'row_count') AS traffic_rows
FROM findings
GROUP BY ALL

-- Each weekly run's first fault, and the least file that has it.
-- uses: opened_files, expected_files, kept_readings, kept_samples
WITH findings AS (
    SELECT site_id, week_start, job,
        CASE WHEN received_at IS NULL THEN 1 WHEN records IS NULL THEN 2 ELSE 7 END AS rank,
        CASE WHEN records IS NULL THEN file_name END AS file_name
    FROM (FROM sites, expected_files) LEFT JOIN opened_files USING (feed_id, file_name)
    UNION ALL
    SELECT site_id, week_start, 'environment', 3, file_name FROM kept_readings WHERE event_time IS NULL
    UNION ALL
    SELECT site_id, week_start, job, 3, file_name FROM kept_samples WHERE event_time IS NULL
    UNION ALL
    SELECT site_id, week_start, 'environment', 4, NULL
    FROM (
        SELECT site_id, week_start FROM sites, expected_files
        EXCEPT
        SELECT site_id, week_start FROM kept_readings WHERE reading IS NOT NULL OR is_nan
    )
    UNION ALL
    SELECT site_id, week_start, job, 5, file_name FROM kept_samples
    WHERE week_start = DATE '2025-09-08'
      AND (counter_value IS NULL OR NOT regexp_full_match(counter_json, '-?\d+'))
    UNION ALL
    SELECT site_id, week_start, job, 6, file_name FROM kept_samples
    WHERE week_start = DATE '2025-09-08' AND increment > 0
      AND speed_text IS NOT NULL AND speed IS NULL AND NOT speed_is_nan
)
SELECT site_id, week_start, job,
    ['missing_file', 'broken_file', 'bad_timestamp', 'no_data', 'bad_counter', 'bad_speed', 'ok'][rank]
        AS status,
    file_name
FROM findings
QUALIFY row_number() OVER (PARTITION BY site_id, week_start, job ORDER BY rank, file_name) = 1

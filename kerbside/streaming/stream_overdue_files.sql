-- The alerts and their withdrawals once all files have arrived.
-- uses: expected_files
WITH deadlines AS (
    SELECT file_name, INTERVAL 6 HOUR + CASE
        WHEN job = 'traffic' THEN week_start + INTERVAL 7 DAY
        WHEN file_name[-7:-6] = '00' THEN file_name[-21:-12]::DATE + INTERVAL 1 DAY
        ELSE file_name[-21:-12]::DATE + to_hours(file_name[-7:-6]::INTEGER)
    END AS deadline
    FROM expected_files
), missed AS (
    SELECT feed_id, file_name, deadline, received_at
    FROM (SELECT DISTINCT feed_id, deadlines.* FROM sites, deadlines)
    LEFT JOIN delivery_files USING (feed_id, file_name)
    WHERE deadline < coalesce(received_at, (SELECT max(received_at) FROM delivery_files))
)
SELECT feed_id, file_name, 'overdue' AS event, deadline AS event_time FROM missed
UNION ALL
SELECT feed_id, file_name, 'withdrawn', received_at FROM missed WHERE received_at IS NOT NULL

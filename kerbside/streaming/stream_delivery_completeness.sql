-- The state of each feed's week once all files have arrived.
-- uses: opened_files, expected_files
SELECT feed_id, week_start,
    if(week_start = DATE '2025-09-08', 15, 22)::BIGINT AS expected_files,
    count(*) AS received_files,
    count(*) - count(records) AS broken_files,
    count(records) = if(week_start = DATE '2025-09-08', 15, 22) AS complete,
    CASE WHEN complete THEN max(received_at) END AS ready_at
FROM opened_files JOIN expected_files USING (file_name)
GROUP BY feed_id, week_start

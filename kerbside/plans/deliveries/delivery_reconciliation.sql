-- Every expected or delivered file with its status.
-- uses: opened_files, expected_files
SELECT feed_id, file_name,
    CASE WHEN received_at IS NULL THEN 'missing'
         WHEN job IS NULL THEN 'unexpected'
         WHEN records IS NULL THEN 'broken'
         WHEN len(records) = 0 THEN 'empty'
         ELSE 'ok'
    END AS status,
    received_at,
    len(records) AS records
FROM (SELECT DISTINCT feed_id, file_name, job FROM sites, expected_files)
FULL JOIN opened_files USING (feed_id, file_name)

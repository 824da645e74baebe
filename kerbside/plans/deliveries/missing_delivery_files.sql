-- The expected files that were not delivered.
-- uses: expected_files
SELECT feed_id, file_name FROM sites, expected_files
EXCEPT
SELECT feed_id, file_name FROM delivery_files

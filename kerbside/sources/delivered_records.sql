-- Every record of every sound file, with its place in the array.
-- uses: opened_files
SELECT feed_id, file_name, unnest(range(len(records))) AS pos, unnest(records) AS record
FROM opened_files

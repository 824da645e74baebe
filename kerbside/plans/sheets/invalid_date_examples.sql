-- The first five unread dates of each sheet that has a datetime column.
-- uses: dated_sheet_rows
SELECT sheet_id, (row_number() OVER (PARTITION BY sheet_id ORDER BY row_no))::INTEGER AS example_no,
    row_no, trimmed AS datetime_text, unread_rows
FROM dated_sheet_rows
WHERE datetime IS NULL AND trimmed IS NOT NULL
QUALIFY example_no <= 5

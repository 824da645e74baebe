-- The hours of the sheets without an unread date.
-- uses: dated_sheet_rows
SELECT sheet_id, row_no, datetime, best_order AS date_order, in_week
FROM dated_sheet_rows
WHERE unread_rows = 0

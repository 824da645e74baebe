-- The missing, repeated and outside hours of every sheet.
-- uses: dated_sheet_rows
SELECT sheet_id, datetime,
    CASE WHEN wanted IS NULL THEN 'outside' WHEN found IS NULL THEN 'missing' ELSE 'repeated' END
        AS defect,
    coalesce(found, 0) AS row_count
FROM (SELECT sheet_id, week_start + to_hours(range) AS datetime, 1 AS wanted FROM hourly_sheets, range(168))
FULL JOIN (
    SELECT sheet_id, datetime, count(*) AS found FROM dated_sheet_rows
    WHERE datetime IS NOT NULL GROUP BY ALL
) USING (sheet_id, datetime)
WHERE wanted IS DISTINCT FROM found

-- The seven frame checks of every sheet.
-- uses: sheet_lines, dated_sheet_rows
SELECT *, observed IS NOT DISTINCT FROM expected AS passed
FROM (
    SELECT sheet_id,
        unnest(['has_datetime', 'not_empty', 'row_count', 'unread_dates', 'surplus_rows',
                'first_hour', 'last_hour']) AS check_name,
        unnest([
            bool_or(list_contains(header, 'datetime'))::BIGINT,
            (count(row_no) > 0)::BIGINT,
            count(row_no),
            count(row_no) - count(datetime),
            count(datetime) - count(DISTINCT datetime),
            min(date_diff('hour', s.week_start::TIMESTAMP, datetime)),
            max(date_diff('hour', s.week_start::TIMESTAMP, datetime))
        ]) AS observed,
        unnest([1, 1, 168, 0, 0, 0, 167]::BIGINT[]) AS expected
    FROM sheet_lines s LEFT JOIN dated_sheet_rows USING (sheet_id)
    GROUP BY sheet_id
)

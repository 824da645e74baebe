-- Every sheet row with its time in day-first and in month-first order.
-- uses: union_hourly_sheets
SELECT r.*, study_id, week_start, kind,
    trim(datetime_text, e' \t\r\n') AS trimmed,
    CASE WHEN replace(trimmed, 'Z', '') NOT LIKE '0000%' AND regexp_full_match(
             replace(trimmed, 'Z', ''),
             '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?([+-]\d\d:\d\d)?)?')
         THEN try_cast(regexp_replace(replace(trimmed, 'Z', ''), '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
    END AS year_first,
    CASE WHEN regexp_full_match(trimmed, '\d\d?\.\d\d?\.\d{4} \d\d?:\d\d')
          AND trimmed NOT LIKE '%.0000 %'
         THEN trimmed
    END AS dotted,
    coalesce(year_first, try_strptime(dotted, '%d.%m.%Y %H:%M')) AS day_first,
    coalesce(year_first, try_strptime(dotted, '%m.%d.%Y %H:%M')) AS month_first
FROM union_hourly_sheets r JOIN hourly_sheets USING (sheet_id)

-- Every sheet with its non-empty lines and the names in the first of them.
SELECT sheet_id, study_id, week_start, kind,
    list_filter(regexp_split_to_array(body, '\r?\n'), lambda line: line <> '') AS lines,
    coalesce(string_split(lines[1], ';'), []) AS header
FROM hourly_sheets

-- One row per sheet row and header position, with the cell and its number.
-- uses: sheet_lines
SELECT sheet_id, study_id, week_start, kind, row_no, place, name,
    list_position(header, name) = place AS is_first_of_name,
    coalesce(string_split(line, ';')[place], '') AS cell,
    try_cast(replace(cell, ',', '.') AS DOUBLE) AS cast_value,
    CASE WHEN regexp_full_match(cell, '[ \t\r\n]*[+-]?(\d+,?\d*|,\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(cast_value)
          AND (name <> 'traffic_pkw_total' OR cast_value = trunc(cast_value) AND abs(cast_value) < 1e15)
         THEN cast_value
    END AS number
FROM (
    SELECT *, unnest(header) AS name, unnest(range(1, len(header) + 1)) AS place
    FROM (
        SELECT * EXCLUDE (lines), unnest(lines[2:]) AS line, unnest(range(1, len(lines))) AS row_no
        FROM sheet_lines
    )
)

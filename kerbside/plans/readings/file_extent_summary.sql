-- Each file's records, hours and readings outside its slice.
-- uses: typed_readings
WITH sliced AS (
    SELECT *,
        regexp_extract(
            source_file, '_(\d{4}-\d\d-\d\d)_([01]\d|2[0-3])-([01]\d|2[0-3])\.json$', ['d', 'a', 'b']
        ) AS part,
        try_cast(part['d'] AS DATE) + to_hours(try_cast(part['a'] AS BIGINT)) AS slice_start,
        try_cast(part['d'] AS DATE) + to_hours((try_cast(part['b'] AS BIGINT) + 23) % 24 + 1) AS slice_end
    FROM typed_readings
)
SELECT source_file,
    count(*) AS records,
    count(*) FILTER (s.usable) AS usable,
    count(DISTINCT datetime) FILTER (s.usable) AS hours,
    min(datetime) FILTER (s.usable) AS first_hour,
    max(datetime) FILTER (s.usable) AS last_hour,
    if(slice_start IS NULL, NULL, count(*) FILTER (s.usable AND event_time < slice_start)) AS before_slice,
    if(slice_start IS NULL, NULL, count(*) FILTER (s.usable AND event_time >= slice_end)) AS after_slice
FROM sliced s
GROUP BY source_file, slice_start

-- Per feed, the hours from the end of a file's slice or period to its arrival.
SELECT feed_id, count(*) AS files, count(*) FILTER (delay > 24) AS late_files,
    avg(delay) AS mean_delay_hours, max(delay) AS max_delay_hours
FROM (
    SELECT feed_id,
        regexp_extract(
            file_name, '_(\d{4}-\d\d-\d\d)_(?:[01]\d|2[0-3])-([01]\d|2[0-3])\.json$', ['d', 'b']
        ) AS part,
        regexp_extract(file_name, '_\d{4}-\d\d-\d\d_(\d{4}-\d\d-\d\d)\.json$', 1) AS last_day,
        coalesce(
            try_cast(part['d'] AS DATE) + to_hours((try_cast(part['b'] AS BIGINT) + 23) % 24 + 1),
            try_cast(last_day AS DATE) + to_hours(24)
        ) AS due,
        date_diff('microsecond', due, received_at) / 3.6e9 AS delay
    FROM delivery_files
)
WHERE delay IS NOT NULL
GROUP BY feed_id

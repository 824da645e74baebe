-- Every traffic record with its time, counter value and speed as far as they can be read.
SELECT *,
    CASE WHEN replace(ts_text, 'Z', '') NOT LIKE '0000%' AND regexp_full_match(
             replace(ts_text, 'Z', ''),
             '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?([+-]\d\d:\d\d)?)?')
         THEN try_cast(regexp_replace(replace(ts_text, 'Z', ''), '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
    END AS event_time,
    date_trunc('hour', event_time) AS datetime,
    CASE WHEN regexp_full_match(
             trim(counter_json, e' \t\r\n'),
             '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|"[ \t\r\n]*[+-]?\d+[ \t\r\n]*"')
          AND abs(try_cast(replace(counter_json, '"', '') AS DOUBLE)) < 1e15
         THEN try_cast(trunc(try_cast(replace(counter_json, '"', '') AS DOUBLE)) AS BIGINT)
    END AS counter_value,
    CASE WHEN regexp_full_match(speed_text, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(speed_text AS DOUBLE))
         THEN try_cast(speed_text AS DOUBLE)
    END AS speed,
    coalesce(regexp_full_match(speed_text, '(?i)[ \t\r\n]*nan[ \t\r\n]*'), false) AS speed_is_nan
FROM traffic_samples

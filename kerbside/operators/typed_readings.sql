-- Every environment record with its time, measure and value as far as they can be read.
SELECT *,
    CASE WHEN replace(ts_text, 'Z', '') NOT LIKE '0000%' AND regexp_full_match(
             replace(ts_text, 'Z', ''),
             '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?([+-]\d\d:\d\d)?)?')
         THEN try_cast(regexp_replace(replace(ts_text, 'Z', ''), '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
    END AS event_time,
    date_trunc('hour', event_time) AS datetime,
    CASE WHEN suffix(param, '_PT10S')
          AND left(param, -6) IN ('CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA')
         THEN left(param, -6)
    END AS measure,
    CASE WHEN regexp_full_match(value_text, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(value_text AS DOUBLE))
         THEN try_cast(value_text AS DOUBLE)
    END AS reading,
    coalesce(regexp_full_match(value_text, '(?i)[ \t\r\n]*nan[ \t\r\n]*'), false) AS is_nan,
    measure IS NOT NULL AND event_time IS NOT NULL AND reading IS NOT NULL AS usable
FROM env_readings

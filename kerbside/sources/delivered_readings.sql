-- The records of the environment files, typed.
-- uses: delivered_records
SELECT feed_id, file_name, pos,
    record ->> 'timestamp' AS ts_text,
    record ->> 'parameter' AS param,
    record ->> 'value' AS value_text,
    CASE WHEN json_type(record, 'sensorId') IN ('BIGINT', 'UBIGINT')
         THEN try_cast(record ->> 'sensorId' AS BIGINT)
    END AS sensor_id,
    CASE WHEN json_type(record, 'lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(record ->> 'lat' AS DOUBLE)
    END AS lat,
    CASE WHEN json_type(record, 'lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN try_cast(record ->> 'lon' AS DOUBLE)
    END AS lon,
    CASE WHEN replace(ts_text, 'Z', '') NOT LIKE '0000%' AND regexp_full_match(
             replace(ts_text, 'Z', ''),
             '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?([+-]\d\d:\d\d)?)?')
         THEN try_cast(regexp_replace(replace(ts_text, 'Z', ''), '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
    END AS event_time,
    CASE WHEN regexp_full_match(value_text, '[ \t\r\n]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\r\n]*')
          AND isfinite(try_cast(value_text AS DOUBLE))
         THEN try_cast(value_text AS DOUBLE)
    END AS reading,
    coalesce(regexp_full_match(value_text, '(?i)[ \t\r\n]*nan[ \t\r\n]*'), false) AS is_nan
FROM delivered_records
WHERE starts_with(file_name, 'sensordata_environment_')

-- The records that each site's environment runs keep.
-- uses: delivered_readings, expected_files
SELECT site_id, week_start, feed_id, file_name, pos, ts_text,
    event_time, date_trunc('hour', event_time) AS datetime,
    left(param, -6) AS measure, reading, is_nan
FROM delivered_readings r
JOIN expected_files USING (file_name)
JOIN sites s USING (feed_id)
WHERE abs(r.lat - s.lat) <= 0.0003::DOUBLE AND abs(r.lon - s.lon) <= 0.0003::DOUBLE
  AND suffix(param, '_PT10S')
  AND measure IN ('CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA')
  AND ts_text IS NOT NULL AND value_text IS NOT NULL

-- The first check that each rejected environment record fails.
-- uses: typed_readings
SELECT source_file, pos, reason, reason = 'bad_timestamp' AS stops_run, ts_text, param, value_text
FROM (
    SELECT *,
        CASE WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
             WHEN NOT EXISTS (
                 FROM sites s
                 WHERE abs(r.lat - s.lat) <= 0.0003::DOUBLE AND abs(r.lon - s.lon) <= 0.0003::DOUBLE
             ) THEN 'outside_sites'
             WHEN measure IS NULL THEN 'unlisted_parameter'
             WHEN ts_text IS NULL OR value_text IS NULL THEN 'incomplete'
             WHEN event_time IS NULL THEN 'bad_timestamp'
             WHEN is_nan THEN 'nan_value'
             WHEN reading IS NULL THEN 'bad_value'
        END AS reason
    FROM typed_readings r
)
WHERE reason IS NOT NULL

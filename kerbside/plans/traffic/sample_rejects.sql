-- The first check that each rejected traffic record fails.
-- uses: typed_samples
SELECT source_file, pos, reason, reason = 'bad_timestamp' AS stops_run,
    location_name, ts_text, counter_json
FROM (
    SELECT *,
        CASE WHEN location_name IS NULL
               OR location_name NOT IN (SELECT location_name FROM site_crossings)
             THEN 'unlisted_crossing'
             WHEN vehicle_type IS DISTINCT FROM 'Car' THEN 'other_type'
             WHEN ts_text IS NULL OR counter_json IS NULL OR zone_id IS NULL THEN 'incomplete'
             WHEN counter_value IS NULL THEN 'bad_counter'
             WHEN event_time IS NULL THEN 'bad_timestamp'
        END AS reason
    FROM typed_samples
)
WHERE reason IS NOT NULL

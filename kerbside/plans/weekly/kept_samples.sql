-- The records that each site's traffic runs keep, with their increments.
-- uses: delivered_samples, expected_files
SELECT *,
    lag(counter_value) OVER (
        PARTITION BY site_id, file_name, location_name, zone_id ORDER BY pos
    ) AS previous_value,
    CASE WHEN previous_value IS NULL THEN 0
         WHEN counter_value < previous_value THEN counter_value
         ELSE counter_value - previous_value
    END AS increment
FROM delivered_samples
JOIN expected_files USING (file_name)
JOIN sites USING (feed_id)
JOIN (SELECT DISTINCT * FROM site_crossings) USING (site_id, location_name)
WHERE vehicle_type = 'Car' AND ts_text IS NOT NULL AND zone_id IS NOT NULL
  AND counter_json IS NOT NULL AND (week_start = DATE '2025-09-08' OR counter_value IS NOT NULL)

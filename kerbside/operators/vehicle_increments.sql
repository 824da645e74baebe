-- The increment of every usable sample, following each counter in file order.
-- uses: typed_samples
SELECT *,
    lag(counter_value) OVER counter AS previous_value,
    lag(event_time) OVER counter AS previous_time,
    coalesce(counter_value < previous_value, false) AS is_reset,
    CASE WHEN previous_value IS NULL THEN 0
         WHEN is_reset THEN counter_value
         ELSE counter_value - previous_value
    END AS increment
FROM typed_samples
WHERE location_name IS NOT NULL AND zone_id IS NOT NULL AND vehicle_type IS NOT NULL
  AND event_time IS NOT NULL AND counter_value IS NOT NULL
WINDOW counter AS (PARTITION BY location_name, zone_id, vehicle_type ORDER BY source_file, pos)

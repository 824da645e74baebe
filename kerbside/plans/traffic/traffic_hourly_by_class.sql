-- Vehicles, speed and share per site, hour and type.
-- uses: vehicle_increments
SELECT site_id, datetime, vehicle_type,
    sum(increment)::BIGINT AS vehicles,
    CASE WHEN NOT bool_or(speed_is_nan)
         THEN sum(increment * speed) / sum(increment) FILTER (speed IS NOT NULL)
    END AS avg_speed,
    coalesce(sum(increment) FILTER (speed IS NOT NULL), 0)::BIGINT AS vehicles_with_speed,
    sum(increment) / sum(sum(increment)) OVER (PARTITION BY site_id, datetime) AS share
FROM vehicle_increments JOIN (SELECT DISTINCT * FROM site_crossings) USING (location_name)
WHERE increment > 0
GROUP BY site_id, datetime, vehicle_type

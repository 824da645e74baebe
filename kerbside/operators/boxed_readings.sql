-- The usable and NaN readings, once for each site whose box holds them.
-- uses: typed_readings
SELECT s.site_id, r.*
FROM typed_readings r
JOIN sites s ON abs(r.lat - s.lat) <= 0.0003::DOUBLE AND abs(r.lon - s.lon) <= 0.0003::DOUBLE
WHERE measure IS NOT NULL AND event_time IS NOT NULL AND (usable OR is_nan)

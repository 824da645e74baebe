-- The records of the December week from all environment files, once for each site whose box holds them.
-- uses: land_environment_files
SELECT r.*, site_id
FROM land_environment_files r
JOIN sites s ON abs(r.lat - s.lat) <= 0.0003::DOUBLE AND abs(r.lon - s.lon) <= 0.0003::DOUBLE
WHERE event_time::DATE BETWEEN DATE '2025-12-06' AND DATE '2025-12-12'
  AND abs(r.lat) <= 90 AND abs(r.lon) <= 180

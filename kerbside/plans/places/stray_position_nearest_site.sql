-- The positions in no box, each with the nearest site within 500 metres.
WITH centres AS (
    FROM sites WHERE abs(lat) <= 90 AND abs(lon) <= 180
), strays AS (
    SELECT lat, lon, count(*) AS records
    FROM env_readings r
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND NOT EXISTS (
        FROM centres s
        WHERE abs(r.lat - s.lat) <= 0.0003::DOUBLE AND abs(r.lon - s.lon) <= 0.0003::DOUBLE
    )
    GROUP BY ALL
), nearest AS (
    SELECT p.lat, p.lon, site_id AS nearest_site_id,
        2 * 6371000 * asin(least(1, sqrt(
            sin(radians(s.lat - p.lat) / 2) ** 2
            + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ** 2
        ))) AS distance_m
    FROM strays p, centres s
    WHERE distance_m <= 500
    QUALIFY row_number() OVER (PARTITION BY p.lat, p.lon ORDER BY distance_m, site_id) = 1
)
SELECT * FROM strays LEFT JOIN nearest USING (lat, lon)

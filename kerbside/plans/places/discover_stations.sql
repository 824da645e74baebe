-- The positions that are connected by steps of at most 0.0003 degrees, by transitive closure.
WITH RECURSIVE positions AS MATERIALIZED (
    SELECT lat, lon, row_number() OVER (ORDER BY lat, lon) AS id
    FROM (SELECT DISTINCT lat, lon FROM env_readings WHERE abs(lat) <= 90 AND abs(lon) <= 180)
), links AS MATERIALIZED (
    SELECT a.id AS a, b.id AS b FROM positions a, positions b
    WHERE abs(a.lat - b.lat) <= 0.0003::DOUBLE AND abs(a.lon - b.lon) <= 0.0003::DOUBLE
), reached(id, origin) AS (
    SELECT id, id FROM positions
    UNION
    SELECT b, origin FROM reached JOIN links ON a = id WHERE origin < b
)
SELECT anchor.lat AS anchor_lat, anchor.lon AS anchor_lon,
    count(DISTINCT p.id) AS positions, count(*) AS records, count(DISTINCT sensor_id) AS sensors,
    avg(r.lat) AS centre_lat, avg(r.lon) AS centre_lon
FROM env_readings r
JOIN positions p ON r.lat = p.lat AND r.lon = p.lon
JOIN (SELECT id, min(origin) AS station FROM reached GROUP BY id) USING (id)
JOIN positions anchor ON anchor.id = station
GROUP BY ALL

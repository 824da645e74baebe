-- The sites that are connected by overlapping boxes or shared crossings, by transitive closure.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.site_id AS a, b.site_id AS b FROM sites a, sites b
    WHERE abs(a.lat - b.lat) <= 0.0006::DOUBLE AND abs(a.lon - b.lon) <= 0.0006::DOUBLE
    UNION
    SELECT a.site_id, b.site_id FROM site_crossings a JOIN site_crossings b USING (location_name)
    WHERE b.site_id IN (SELECT site_id FROM sites)
), reached(site_id, origin) AS (
    SELECT site_id, site_id FROM sites
    UNION
    SELECT b, origin FROM reached JOIN links ON a = site_id
), members AS (
    SELECT site_id, min(origin) AS group_id FROM reached GROUP BY site_id
)
SELECT site_id, group_id, group_sites, group_crossings
FROM members JOIN (
    SELECT group_id, count(DISTINCT site_id) AS group_sites, count(DISTINCT location_name) AS group_crossings
    FROM members LEFT JOIN site_crossings USING (site_id) GROUP BY group_id
) USING (group_id)

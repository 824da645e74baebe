-- The car increments, once for each site that lists their crossing.
-- uses: car_increments
SELECT * FROM car_increments JOIN (SELECT DISTINCT * FROM site_crossings) USING (location_name)

-- Each pollutant value against the median of the other sites of its feed in that hour.
-- uses: present_values
WITH placed AS (
    SELECT v.*, feed_id FROM present_values v JOIN sites USING (site_id)
    WHERE measure NOT IN ('TA', 'RH', 'PA')
)
SELECT own.site_id, own.hour_start, own.measure, own.feed_id, own.value AS observed, own.cars,
    count(other.site_id) AS other_sites, median(other.value) AS town_level,
    round(own.value - median(other.value), 6) AS excess
FROM placed own
LEFT JOIN placed other
    ON other.feed_id = own.feed_id AND other.hour_start = own.hour_start AND other.measure = own.measure
   AND other.site_id <> own.site_id
GROUP BY own.site_id, own.hour_start, own.measure, own.feed_id, own.value, own.cars

-- Falls and backward samples of every counter.
-- uses: vehicle_increments
SELECT location_name, zone_id, vehicle_type,
    count(*) AS samples,
    count(*) FILTER (is_reset) AS falls,
    count(*) FILTER (event_time < previous_time) AS backward_samples,
    count(*) FILTER (is_reset AND event_time < previous_time) AS backward_falls,
    coalesce(sum(increment) FILTER (increment > 0), 0)::BIGINT AS vehicles,
    coalesce(sum(increment) FILTER (increment > 0 AND is_reset), 0)::BIGINT AS vehicles_from_falls,
    greatest(max(increment), 0) AS largest_increment
FROM vehicle_increments
GROUP BY ALL

-- The increments of the car counters.
-- uses: vehicle_increments
SELECT *, greatest(increment, 0) AS cars FROM vehicle_increments WHERE vehicle_type = 'Car'

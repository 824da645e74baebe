-- The joined December hours of the sites whose two runs succeed.
-- uses: environment_week_hourly, traffic_week_dense
SELECT * FROM environment_week_hourly JOIN traffic_week_dense USING (site_id, datetime)

-- The joined September hours of the sites whose traffic fills exactly that week.
-- uses: environment_week_hourly, traffic_week_sparse
SELECT *
FROM environment_week_hourly JOIN traffic_week_sparse USING (site_id, datetime)
WHERE site_id IN (
    SELECT site_id FROM traffic_week_sparse GROUP BY ALL
    HAVING count(*) = 168
       AND min(datetime) = TIMESTAMP '2025-09-08 00:00:00'
       AND max(datetime) = TIMESTAMP '2025-09-14 23:00:00'
)

-- The sliding hours with mostly high NO2 once all records have arrived.
-- uses: boxed_readings
SELECT site_id, time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(15 * range) AS window_start,
    count(*) AS readings, count(*) FILTER (reading > 40) AS high_readings, avg(reading) AS mean_no2
FROM boxed_readings, range(4)
WHERE usable AND measure = 'NO2'
GROUP BY ALL
HAVING readings >= 3 AND 2 * high_readings > readings

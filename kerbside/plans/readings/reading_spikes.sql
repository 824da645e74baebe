-- The readings more than ten MADs from their sensor's median of the day.
-- uses: typed_readings
WITH centred AS (
    SELECT *,
        quantile_disc(reading, 0.5) OVER (PARTITION BY sensor_id, measure, event_time::DATE) AS day_median
    FROM typed_readings
    WHERE usable AND sensor_id IS NOT NULL
)
SELECT source_file, pos, sensor_id, measure, event_time, reading, day_median,
    quantile_disc(abs(reading - day_median), 0.5) OVER day AS day_mad
FROM centred
WINDOW day AS (PARTITION BY sensor_id, measure, event_time::DATE)
QUALIFY count(*) OVER day >= 12 AND day_mad > 0 AND abs(reading - day_median) > 10 * day_mad

-- One version for each move of a sensor.
-- uses: typed_readings
WITH fixes AS (
    SELECT sensor_id, event_time, lat, lon
    FROM typed_readings
    WHERE sensor_id IS NOT NULL AND event_time IS NOT NULL AND isfinite(lat) AND isfinite(lon)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, event_time ORDER BY source_file DESC, pos DESC) = 1
), moves AS (
    FROM fixes
    WINDOW track AS (PARTITION BY sensor_id ORDER BY event_time)
    QUALIFY row_number() OVER track = 1
         OR abs(lat - lag(lat) OVER track) > 0.0003::DOUBLE
         OR abs(lon - lag(lon) OVER track) > 0.0003::DOUBLE
)
SELECT sensor_id, row_number() OVER history AS version_no, event_time AS valid_from,
    lead(event_time) OVER history AS valid_to, lat, lon, valid_to IS NULL AS is_current
FROM moves
WINDOW history AS (PARTITION BY sensor_id ORDER BY event_time)

-- Linear interpolation across gaps of one to three hours.
-- uses: present_values
SELECT site_id, measure, hour_start + to_hours(k) AS hour_start, gap_hours,
    value + (next_value - value) * k / (gap_hours + 1) AS filled_value
FROM (
    SELECT *, lead(value) OVER series AS next_value,
        (date_diff('hour', hour_start, lead(hour_start) OVER series) - 1)::INTEGER AS gap_hours
    FROM present_values
    WINDOW series AS (PARTITION BY site_id, measure ORDER BY hour_start)
), range(1, 4) steps(k)
WHERE gap_hours BETWEEN k AND 3

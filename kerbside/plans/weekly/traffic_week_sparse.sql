-- The hours with traffic in the September files.
-- uses: busy_hours
SELECT * EXCLUDE (week_start) FROM busy_hours WHERE week_start = DATE '2025-09-08'

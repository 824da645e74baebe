-- The 168 hours of the archive week.
SELECT TIMESTAMP '2025-10-20' + to_hours(range) AS datetime FROM range(168)

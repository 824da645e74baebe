-- The 37 files that each feed should deliver, with the week and the job that they belong to.
SELECT week_start, 'environment' AS job,
    'sensordata_environment_' || (week_start + day::INTEGER) || '_' || slice || '.json' AS file_name
FROM (
    SELECT DATE '2025-09-08' AS week_start, unnest(['00-12', '12-00']) AS slice
    UNION ALL
    SELECT DATE '2025-12-06', unnest(['00-08', '08-16', '16-00'])
), range(7) days(day)
UNION ALL
SELECT DATE '2025-09-08', 'traffic', 'sensordata_traffix_2025-09-08_2025-09-14.json'
UNION ALL
SELECT DATE '2025-12-06', 'traffic', 'sensordata_traffic_2025-12-06_2025-12-12.json'

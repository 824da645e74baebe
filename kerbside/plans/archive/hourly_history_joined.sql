-- The published hours, with the archive week as its records give it.
-- uses: export_hourly_csv, archive_hourly_joined
FROM export_hourly_csv WHERE date_trunc('week', datetime) <> DATE '2025-10-20'
UNION ALL
FROM archive_hourly_joined

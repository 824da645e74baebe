-- Each header against the standard columns of its kind.
-- uses: sheet_lines
SELECT sheet_id,
    list_filter(standard, lambda name: NOT list_contains(header, name)) AS missing_columns,
    list_filter(header, lambda name: NOT list_contains(standard, name)) AS extra_columns,
    header[:len(standard)] = standard AS in_order,
    list_has_all(header, standard) AS passed
FROM sheet_lines JOIN (VALUES
    ('environment', ['datetime', 'CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA']),
    ('traffic', ['datetime', 'traffic_pkw_total', 'traffic_pkw_avg_speed'])
) standards(kind, standard) USING (kind)

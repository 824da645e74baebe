-- Every sheet row under the standard columns.
-- uses: sheet_cells
SELECT sheet_id, row_no,
    min(cell) FILTER (is_first_of_name AND name = 'datetime') AS datetime_text,
    min(number) FILTER (is_first_of_name AND name = 'CO') AS "CO",
    min(number) FILTER (is_first_of_name AND name = 'NO') AS "NO",
    min(number) FILTER (is_first_of_name AND name = 'NO2') AS "NO2",
    min(number) FILTER (is_first_of_name AND name = 'O3') AS "O3",
    min(number) FILTER (is_first_of_name AND name = 'PM10') AS "PM10",
    min(number) FILTER (is_first_of_name AND name = 'PM100') AS "PM100",
    min(number) FILTER (is_first_of_name AND name = 'PM25') AS "PM25",
    min(number) FILTER (is_first_of_name AND name = 'TA') AS "TA",
    min(number) FILTER (is_first_of_name AND name = 'RH') AS "RH",
    min(number) FILTER (is_first_of_name AND name = 'PA') AS "PA",
    (min(number) FILTER (is_first_of_name AND name = 'traffic_pkw_total'))::BIGINT AS traffic_pkw_total,
    min(number) FILTER (is_first_of_name AND name = 'traffic_pkw_avg_speed') AS traffic_pkw_avg_speed,
    coalesce(list(name || '=' || cell ORDER BY place) FILTER (name NOT IN (
        'datetime', 'traffic_pkw_total', 'traffic_pkw_avg_speed',
        'CO', 'NO', 'NO2', 'O3', 'PM10', 'PM100', 'PM25', 'TA', 'RH', 'PA'
    )), []) AS extra_cells
FROM sheet_cells
GROUP BY ALL

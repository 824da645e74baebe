-- Every hour of every study and week with both sheets, repeats merged and gaps filled.
-- uses: dated_sheet_rows
SELECT study_id, week_start, datetime,
    avg("CO") FILTER (kind = 'environment') AS "CO",
    avg("NO") FILTER (kind = 'environment') AS "NO",
    avg("NO2") FILTER (kind = 'environment') AS "NO2",
    avg("O3") FILTER (kind = 'environment') AS "O3",
    avg("PM10") FILTER (kind = 'environment') AS "PM10",
    avg("PM100") FILTER (kind = 'environment') AS "PM100",
    avg("PM25") FILTER (kind = 'environment') AS "PM25",
    avg("TA") FILTER (kind = 'environment') AS "TA",
    avg("RH") FILTER (kind = 'environment') AS "RH",
    avg("PA") FILTER (kind = 'environment') AS "PA",
    coalesce(sum(traffic_pkw_total) FILTER (kind = 'traffic'), 0)::BIGINT AS traffic_pkw_total,
    avg(traffic_pkw_avg_speed) FILTER (kind = 'traffic') AS traffic_pkw_avg_speed,
    count(*) FILTER (kind = 'environment') AS environment_rows,
    count(*) FILTER (kind = 'traffic') AS traffic_rows
FROM (
    SELECT study_id, week_start, week_start + to_hours(range) AS datetime
    FROM (
        SELECT study_id, week_start FROM hourly_sheets WHERE kind = 'environment'
        INTERSECT
        SELECT study_id, week_start FROM hourly_sheets WHERE kind = 'traffic'
    ), range(168)
) LEFT JOIN dated_sheet_rows USING (study_id, week_start, datetime)
GROUP BY ALL

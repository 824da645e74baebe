-- The paired hours of the studies whose month-first sheets give 168 pairs after merging.
-- uses: sheet_lines, sheet_times
WITH bounded AS (
    SELECT *, date_trunc('hour', month_first) AS datetime
    FROM sheet_times
    WINDOW sheet AS (PARTITION BY sheet_id)
    QUALIFY count(*) OVER sheet = 168 AND count(month_first) OVER sheet = 168
        AND min(datetime) OVER sheet = week_start
        AND max(datetime) OVER sheet = week_start + INTERVAL 167 HOURS
), environment AS (
    SELECT study_id, week_start, datetime,
        avg("CO") AS "CO",
        avg("NO") AS "NO",
        avg("NO2") AS "NO2",
        avg("O3") AS "O3",
        avg("PM10") AS "PM10",
        avg("PM100") AS "PM100",
        avg("PM25") AS "PM25",
        avg("TA") AS "TA",
        avg("RH") AS "RH",
        avg("PA") AS "PA"
    FROM bounded WHERE kind = 'environment' GROUP BY ALL
), traffic AS (
    SELECT study_id, week_start, datetime,
        coalesce(sum(traffic_pkw_total), 0)::BIGINT AS traffic_pkw_total,
        avg(traffic_pkw_avg_speed) AS traffic_pkw_avg_speed
    FROM bounded
    WHERE kind = 'traffic' AND sheet_id IN (
        SELECT sheet_id FROM sheet_lines
        WHERE list_has_all(header, ['traffic_pkw_total', 'traffic_pkw_avg_speed'])
    )
    GROUP BY ALL
)
SELECT * FROM environment JOIN traffic USING (study_id, week_start, datetime)
QUALIFY count(*) OVER (PARTITION BY study_id, week_start) = 168

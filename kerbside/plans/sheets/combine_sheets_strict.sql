-- The paired hours of the studies whose two sheets hold each hour of the week exactly once.
-- uses: dated_sheet_rows
WITH whole AS (
    FROM dated_sheet_rows
    WHERE sheet_id IN (
        SELECT sheet_id FROM dated_sheet_rows GROUP BY ALL
        HAVING count(*) = 168 AND count(DISTINCT datetime) FILTER (in_week) = 168
    )
)
SELECT study_id, week_start, datetime,
    e."CO", e."NO", e."NO2", e."O3", e."PM10", e."PM100", e."PM25", e."TA", e."RH", e."PA",
    t.traffic_pkw_total, t.traffic_pkw_avg_speed
FROM whole e JOIN whole t USING (study_id, week_start, datetime)
WHERE e.kind = 'environment' AND t.kind = 'traffic'

-- The days above the WHO guideline level, per site and pollutant.
-- uses: daily_pollutant_summary
SELECT site_id, measure, level::DOUBLE AS level, count(*) AS judged_days,
    count(*) FILTER (round(value, 9) > level) AS days_above, max(value) AS worst_value
FROM (SELECT *, if(measure = 'O3', max_8h_mean, daily_mean) AS value FROM daily_pollutant_summary)
JOIN (VALUES ('NO2', 25), ('O3', 100), ('PM10', 45), ('PM25', 15)) levels(measure, level) USING (measure)
WHERE value IS NOT NULL
GROUP BY ALL

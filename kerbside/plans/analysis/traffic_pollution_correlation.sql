-- Pearson's and Spearman's correlation of cars with each pollutant.
-- uses: present_values
SELECT site_id, measure, count(*) AS hours,
    CASE WHEN count(DISTINCT cars) > 1 AND count(DISTINCT value) > 1 THEN corr(cars, value) END AS pearson,
    CASE WHEN pearson IS NOT NULL THEN corr(cars_rank, value_rank) END AS spearman
FROM (
    SELECT *,
        (rank() OVER by_cars + count(*) OVER by_cars) / 2 AS cars_rank,
        (rank() OVER by_value + count(*) OVER by_value) / 2 AS value_rank
    FROM present_values
    WHERE cars IS NOT NULL AND measure NOT IN ('TA', 'RH', 'PA')
    WINDOW by_cars AS (PARTITION BY site_id, measure ORDER BY cars),
        by_value AS (PARTITION BY site_id, measure ORDER BY value)
)
GROUP BY site_id, measure
HAVING hours >= 24

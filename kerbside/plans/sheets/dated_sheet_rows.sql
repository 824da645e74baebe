-- Every sheet row with its hour in the sheet's best order.
-- uses: sheet_times, sheet_date_order_scores
SELECT *,
    date_trunc('hour', if(best_order = 'day_first', day_first, month_first)) AS datetime,
    datetime BETWEEN week_start AND week_start + INTERVAL 167 HOURS AS in_week
FROM sheet_times JOIN sheet_date_order_scores USING (sheet_id)

-- uses: history_panel
SELECT
    store_id, next_date,
    recent[1] AS log_sales_lag_1, recent[2] AS log_sales_lag_2, recent[7] AS log_sales_lag_7,
    recent[14] AS log_sales_lag_14, recent[30] AS log_sales_lag_30,
    list_avg(recent[:7]) AS log_sales_roll_mean_7, list_avg(recent[:30]) AS log_sales_roll_mean_30,
    list_stddev_pop(recent[:7]) AS log_sales_roll_std_7, list_stddev_pop(recent[:30]) AS log_sales_roll_std_30
FROM (
    SELECT store_id, max(sale_date) + 1 AS next_date, list(log_sales ORDER BY sale_date DESC) AS recent
    FROM history_panel
    GROUP BY store_id
)

-- uses: panels
SELECT
    feed, store_id, sale_date, log_sales, promo,
    lag(log_sales, 1) OVER days AS log_sales_lag_1,
    lag(log_sales, 2) OVER days AS log_sales_lag_2,
    lag(log_sales, 7) OVER days AS log_sales_lag_7,
    lag(log_sales, 14) OVER days AS log_sales_lag_14,
    lag(log_sales, 30) OVER days AS log_sales_lag_30,
    avg(log_sales) OVER week_before AS log_sales_roll_mean_7,
    avg(log_sales) OVER month_before AS log_sales_roll_mean_30,
    stddev_pop(log_sales) OVER week_before AS log_sales_roll_std_7,
    stddev_pop(log_sales) OVER month_before AS log_sales_roll_std_30
FROM panels
WINDOW
    days AS (PARTITION BY feed, store_id ORDER BY sale_date),
    week_before AS (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
    month_before AS (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)

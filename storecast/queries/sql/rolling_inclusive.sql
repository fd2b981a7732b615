-- uses: history_panel
SELECT
    store_id, sale_date,
    if(count(*) OVER last_7 = 7, avg(log_sales) OVER last_7, NULL) AS log_sales_roll_mean_7,
    if(count(*) OVER last_30 = 30, avg(log_sales) OVER last_30, NULL) AS log_sales_roll_mean_30,
    if(count(*) OVER last_7 = 7, stddev_samp(log_sales) OVER last_7, NULL) AS log_sales_roll_std_7,
    if(count(*) OVER last_30 = 30, stddev_samp(log_sales) OVER last_30, NULL) AS log_sales_roll_std_30
FROM history_panel
WINDOW
    last_7 AS (PARTITION BY store_id ORDER BY sale_date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY store_id ORDER BY sale_date ROWS 29 PRECEDING)

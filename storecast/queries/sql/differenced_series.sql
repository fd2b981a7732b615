-- uses: history_panel
SELECT *, diff_1 - lag(diff_1, 7) OVER (PARTITION BY store_id ORDER BY sale_date) AS diff_1_7
FROM (
    SELECT store_id, sale_date, log_sales - lag(log_sales) OVER (PARTITION BY store_id ORDER BY sale_date) AS diff_1
    FROM history_panel
)
WHERE diff_1 IS NOT NULL

-- uses: baseline_predictions, history_panel
SELECT * EXCLUDE (naive_mae), mae / nullif(naive_mae, 0) AS mase
FROM (
    SELECT
        store_id, model, mode, count(*) AS n_test,
        avg(abs(actual_sales - predicted_sales)) AS mae,
        sqrt(avg(pow(actual_sales - predicted_sales, 2))) AS rmse,
        100 * avg(abs(actual_sales - predicted_sales) / actual_sales) FILTER (actual_sales > 0) AS mape
    FROM baseline_predictions
    GROUP BY ALL
)
LEFT JOIN (
    SELECT a.store_id, avg(abs(a.sales - b.sales)) AS naive_mae
    FROM history_panel a
    JOIN history_panel b ON b.store_id = a.store_id AND b.sale_date = a.sale_date - 7
    WHERE a.day_index < a.split_idx
    GROUP BY ALL
) USING (store_id)

-- uses: benchmark_predictions
SELECT store_id, model, mode, sale_date, step, actual_sales, pred_log, predicted_sales, residual
FROM benchmark_predictions
WHERE feed = 'history'

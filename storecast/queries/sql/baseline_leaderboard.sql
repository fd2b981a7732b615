-- uses: error_metrics
SELECT store_id, a.model AS best_model, a.mae, a.rmse, a.mape, a.mase, b.rmse AS runner_up_rmse
FROM error_metrics a
JOIN error_metrics b USING (store_id, mode)
WHERE mode = 'recursive' AND (round(a.rmse, 6), a.model) < (round(b.rmse, 6), b.model)

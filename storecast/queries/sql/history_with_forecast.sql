-- uses: best_benchmark_forecasts, recent_history
SELECT store_id, sale_date AS timeline_date, 'history' AS kind, sales
FROM recent_history
SEMI JOIN best_benchmark_forecasts USING (store_id)
UNION ALL BY NAME
SELECT * EXCLUDE (horizon, step, forecast_date), forecast_date AS timeline_date, 'forecast' AS kind
FROM best_benchmark_forecasts
WHERE horizon = 30

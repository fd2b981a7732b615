-- uses: best_benchmark_forecasts
SELECT
    store_id, date_trunc('week', forecast_date)::DATE AS week_start, model, count(*) AS n_days,
    sum(predicted_sales) AS expected_sales,
    sum(upper_80) AS staffing_sales,
    sum(greatest(upper_95 - predicted_sales, 0)) AS safety_stock
FROM best_benchmark_forecasts
WHERE horizon = 90
GROUP BY ALL

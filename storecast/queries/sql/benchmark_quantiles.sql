-- uses: benchmark_predictions
SELECT
    feed, store_id, model, mode, count(*) AS n_test,
    quantile_cont(residual, 0.025) AS q025, quantile_cont(residual, 0.1) AS q100,
    quantile_cont(residual, 0.9) AS q900, quantile_cont(residual, 0.975) AS q975
FROM benchmark_predictions
GROUP BY ALL

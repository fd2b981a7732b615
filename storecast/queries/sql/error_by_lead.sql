-- uses: baseline_predictions
SELECT
    model, (step + 6) // 7 AS lead_week,
    count(DISTINCT store_id) AS n_stores,
    count(DISTINCT (store_id, sale_date)) AS n_days,
    avg(abs(residual)) FILTER (mode = 'recursive') AS recursive_mae,
    avg(abs(residual)) FILTER (mode = 'one_step') AS one_step_mae,
    avg(residual) FILTER (mode = 'recursive') AS recursive_bias
FROM baseline_predictions
GROUP BY ALL

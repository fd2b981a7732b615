-- uses: history_panel, baseline_leaderboard, store_insights, error_segments, residual_quantiles, profile_scenarios
SELECT *
FROM (
    SELECT
        store_id, split_idx, min(sale_date) AS test_start, max(sale_date) AS test_end, count(*)::INTEGER AS n_test_dates
    FROM history_panel
    WHERE day_index >= split_idx
    GROUP BY ALL
)
JOIN (SELECT store_id, best_model, rmse AS best_rmse FROM baseline_leaderboard) USING (store_id)
JOIN (SELECT store_id, avg_sales, peak_dow, promo_lift_pct FROM store_insights) USING (store_id)
JOIN (SELECT store_id, count(*)::INTEGER AS n_segments FROM error_segments GROUP BY ALL) USING (store_id)
JOIN (
    SELECT store_id, [q025, q100, q900, q975] AS residual_quantiles
    FROM residual_quantiles
    WHERE model = 'profile' AND mode = 'one_step'
) USING (store_id)
JOIN (
    SELECT
        store_id,
        avg(predicted_sales) FILTER (scenario = 'none') AS none_avg,
        avg(predicted_sales) FILTER (scenario = 'full') AS full_avg
    FROM profile_scenarios
    WHERE step <= 30
    GROUP BY ALL
) USING (store_id)

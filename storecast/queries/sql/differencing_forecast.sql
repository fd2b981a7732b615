-- uses: history_panel, differenced_series
WITH RECURSIVE rolled AS (
    SELECT
        store_id, 0 AS step, max(sale_date) AS day, list(log_sales ORDER BY sale_date DESC)[:8] AS recent, 0 AS growth
    FROM history_panel
    WHERE n_days >= 9
    GROUP BY store_id
    UNION ALL
    SELECT
        store_id, step + 1, day + 1, [recent[1] + recent[7] - recent[8]] || recent[:7],
        growth + (step // 7 + 1) * (step // 7 + 1)
    FROM rolled
    WHERE step < 30
)
SELECT
    store_id, step, day AS forecast_date, recent[1] AS mean_log, sqrt(variance * growth) AS se,
    exp(mean_log) - 1 AS predicted_sales,
    exp(mean_log - 1.281552 * se) - 1 AS lower_80,
    exp(mean_log + 1.281552 * se) - 1 AS upper_80,
    exp(mean_log - 1.959964 * se) - 1 AS lower_95,
    exp(mean_log + 1.959964 * se) - 1 AS upper_95
FROM rolled
JOIN (SELECT store_id, avg(diff_1_7 * diff_1_7) AS variance FROM differenced_series GROUP BY ALL) USING (store_id)
WHERE step > 0

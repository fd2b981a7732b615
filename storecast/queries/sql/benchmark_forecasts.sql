-- uses: panels, profile_values, benchmark_quantiles
SELECT
    feed, store_id, model, horizon, step, forecast_date,
    exp(f) - 1 AS predicted_sales,
    exp(f + q100) - 1 AS lower_80, exp(f + q900) - 1 AS upper_80,
    exp(f + q025) - 1 AS lower_95, exp(f + q975) - 1 AS upper_95
FROM (
    SELECT *, last_date + step AS forecast_date, isodow(forecast_date) - 1 AS day_of_week
    FROM (
        SELECT *, unnest(range(1, horizon + 1))::INTEGER AS step
        FROM (
            SELECT feed, store_id, max(sale_date) AS last_date, unnest([30, 90, 180]) AS horizon
            FROM panels
            GROUP BY feed, store_id
        )
    )
)
JOIN (
    SELECT feed, store_id, day_of_week, unnest(['lag7', 'profile']) AS model, unnest([log_sales, profile]) AS f
    FROM panels
    JOIN profile_values USING (feed, store_id, day_of_week, promo)
    WHERE day_index >= n_days - 7
) USING (feed, store_id, day_of_week)
JOIN benchmark_quantiles USING (feed, store_id, model)
WHERE mode = 'one_step'

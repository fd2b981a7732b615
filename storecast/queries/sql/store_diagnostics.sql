-- uses: trend_volatility, monthly_profile, promo_distribution, autocorrelation, partial_autocorrelation, seasonal_decomposition, feature_correlation
SELECT *
FROM (
    SELECT store_id, count(*) AS n_days, last(std_30 ORDER BY sale_date) AS last_std_30
    FROM trend_volatility
    GROUP BY ALL
)
JOIN (SELECT store_id, first(month ORDER BY avg_sales DESC, month) AS peak_month FROM monthly_profile GROUP BY ALL)
    USING (store_id)
LEFT JOIN (SELECT store_id, median AS promo_median FROM promo_distribution WHERE promo = 1) USING (store_id)
LEFT JOIN (SELECT store_id, acf AS acf_7 FROM autocorrelation WHERE lag_days = 7) USING (store_id)
LEFT JOIN (SELECT store_id, pacf AS pacf_7 FROM partial_autocorrelation WHERE lag_days = 7) USING (store_id)
LEFT JOIN (SELECT store_id, max(seasonal) - min(seasonal) AS weekly_swing FROM seasonal_decomposition GROUP BY ALL)
    USING (store_id)
LEFT JOIN (
    SELECT store_id, correlation AS promo_correlation
    FROM feature_correlation
    WHERE feature_a = 'log_sales' AND feature_b = 'promo'
) USING (store_id)

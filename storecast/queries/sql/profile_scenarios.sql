-- uses: scenario_days, profile_values
SELECT s.*, exp(profile) - 1 AS predicted_sales
FROM scenario_days s
JOIN profile_values p ON p.store_id = s.store_id AND p.promo = s.promo AND day_of_week = isodow(forecast_date) - 1
WHERE feed = 'history'

-- uses: validate_forecast_requests, profile_scenarios
SELECT r.* EXCLUDE (model), first_date, last_date, total_predicted
FROM validate_forecast_requests r
LEFT JOIN (
    SELECT
        request_id, min(forecast_date) AS first_date, max(forecast_date) AS last_date,
        sum(predicted_sales) AS total_predicted
    FROM validate_forecast_requests
    JOIN profile_scenarios USING (store_id, scenario)
    WHERE status = 'ok' AND step <= horizon
    GROUP BY ALL
) USING (request_id)

-- uses: reported_forecasts
SELECT
    store_id, model, count(*) AS n_days,
    avg(abs(predicted_sales - sales)) AS mae, avg(predicted_sales - sales) AS bias,
    count(*) FILTER (sales BETWEEN lower_80 - 0.001 AND upper_80 + 0.001) AS n_in_80,
    count(*) FILTER (sales BETWEEN lower_95 - 0.001 AND upper_95 + 0.001) AS n_in_95
FROM reported_forecasts
GROUP BY ALL

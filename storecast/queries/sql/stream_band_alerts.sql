-- uses: reported_forecasts
SELECT
    store_id, sale_date, report_id, if(sales < lower_95, 'below', 'above') AS direction,
    sales, predicted_sales, lower_95, upper_95
FROM reported_forecasts
WHERE model = 'profile' AND sales NOT BETWEEN lower_95 - 0.001 AND upper_95 + 0.001

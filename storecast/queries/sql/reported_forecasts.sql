-- uses: banded_forecasts, counting_reports
-- The days of the 30-day forecasts that the update has a report for.
SELECT f.*, sale_date, report_id, sales
FROM banded_forecasts f
JOIN counting_reports r ON r.store_id = f.store_id AND sale_date = forecast_date
WHERE horizon = 30 AND feed = 'update'

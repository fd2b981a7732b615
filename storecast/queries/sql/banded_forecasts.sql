-- uses: benchmark_forecasts
SELECT * EXCLUDE (feed) FROM benchmark_forecasts WHERE feed = 'history'

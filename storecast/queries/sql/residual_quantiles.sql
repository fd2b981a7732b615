-- uses: benchmark_quantiles
SELECT * EXCLUDE (feed) FROM benchmark_quantiles WHERE feed = 'history'

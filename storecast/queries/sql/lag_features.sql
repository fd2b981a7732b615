-- uses: history_inputs
SELECT store_id, sale_date, log_sales, COLUMNS('_lag_') FROM history_inputs WHERE feed = 'history'

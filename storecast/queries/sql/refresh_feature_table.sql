-- uses: history_inputs, store_inputs
SELECT store_id, sale_date, log_sales, promo, promo2, COLUMNS('_lag_|_roll_')
FROM history_inputs
JOIN store_inputs USING (feed, store_id, sale_date)
WHERE feed = 'merged'

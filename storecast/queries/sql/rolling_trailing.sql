-- uses: history_inputs
SELECT store_id, sale_date, COLUMNS('_roll_') FROM history_inputs WHERE feed = 'history'

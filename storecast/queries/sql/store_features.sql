-- uses: store_inputs, history_panel
SELECT * EXCLUDE (feed) FROM store_inputs SEMI JOIN history_panel USING (store_id, sale_date) WHERE feed = 'history'

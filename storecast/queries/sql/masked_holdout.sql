-- uses: training_matrix
SELECT store_id, sale_date, is_train, promo, if(is_train, COLUMNS('^log_sales'), NULL) FROM training_matrix

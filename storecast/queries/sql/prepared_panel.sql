-- uses: history_panel, clean_metadata
SELECT
    store_id, sale_date, sales, customers, is_open, promo, state_holiday, school_holiday, log_sales,
    m.* EXCLUDE (store_id, n_rows)
FROM history_panel
JOIN clean_metadata m USING (store_id)
WHERE store_id IN (SELECT store_id FROM retrain_requests)

-- uses: history_panel, date_fields, holiday_features, store_features, history_inputs
SELECT
    store_id, sale_date, sales, p.log_sales, p.promo,
    d.* EXCLUDE (sale_date),
    h.* EXCLUDE (store_id, sale_date),
    s.* EXCLUDE (store_id, sale_date),
    i.* EXCLUDE (feed, store_id, sale_date, log_sales, promo)
FROM history_panel p
JOIN date_fields d USING (sale_date)
JOIN holiday_features h USING (store_id, sale_date)
JOIN store_features s USING (store_id, sale_date)
JOIN history_inputs i USING (store_id, sale_date)
WHERE feed = 'history'

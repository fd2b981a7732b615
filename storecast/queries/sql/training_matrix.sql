-- uses: feature_table, chronological_split, ready_stores
SELECT is_train, f.* EXCLUDE (sales, year, store_type, assortment)
FROM feature_table f
JOIN chronological_split USING (store_id, sale_date)
JOIN ready_stores USING (store_id)
WHERE day_index >= 30

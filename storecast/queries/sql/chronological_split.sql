-- uses: history_panel
SELECT
    store_id, sale_date, day_index, split_idx, day_index < split_idx AS is_train,
    CASE WHEN NOT is_train THEN 'test' WHEN day_index < split_idx * 17 // 20 THEN 'fit' ELSE 'validation' END AS stage
FROM history_panel

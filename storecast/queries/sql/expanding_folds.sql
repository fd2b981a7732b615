-- uses: history_panel, ready_stores
SELECT
    store_id, fold,
    count(*) FILTER (place < 0) AS n_train,
    count(*) FILTER (place >= 0) AS n_validation,
    min(sale_date) AS train_start,
    max(sale_date) FILTER (place < 0) AS train_end,
    min(sale_date) FILTER (place >= 0) AS validation_start,
    max(sale_date) AS validation_end
FROM (
    SELECT *, (split_idx - 30) // 5 AS length, day_index - (split_idx - (4 - fold) * length) AS place
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS fold FROM history_panel JOIN ready_stores USING (store_id))
)
WHERE day_index >= 30 AND place < length
GROUP BY ALL

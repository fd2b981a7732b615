-- uses: panels, profile_values
SELECT *, exp(pred_log) - 1 AS predicted_sales, log_sales - pred_log AS residual
FROM (
    SELECT
        t.*, t.day_index - t.split_idx + 1 AS step, t.sales AS actual_sales,
        unnest(['lag7', 'lag7', 'profile', 'profile']) AS model,
        unnest(['one_step', 'recursive', 'one_step', 'recursive']) AS mode,
        unnest([week_ago.log_sales, last_train.log_sales, profile, profile]) AS pred_log
    FROM panels t
    JOIN profile_values USING (feed, store_id, day_of_week, promo)
    JOIN (SELECT * FROM panels WHERE split_idx - day_index BETWEEN 1 AND 7) last_train
        USING (feed, store_id, day_of_week)
    JOIN panels week_ago
        ON week_ago.feed = t.feed AND week_ago.store_id = t.store_id AND week_ago.sale_date = t.sale_date - 7
    WHERE t.day_index >= t.split_idx
)

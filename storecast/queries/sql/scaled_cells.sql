-- uses: feature_table, chronological_split, ready_stores
-- One row per ready store, day and channel.
SELECT *, (value - mean) / scale AS z
FROM (
    SELECT
        *,
        avg(value) FILTER (is_train) OVER same_channel AS mean,
        stddev_pop(value) FILTER (is_train) OVER same_channel AS deviation,
        if(deviation < 1e-9, 1, deviation) AS scale
    FROM (
        SELECT
            store_id, sale_date, day_index, is_train, stage,
            unnest(range(1, 14)) AS channel,
            unnest([
                promo, promo2, holiday_binary, holiday_a, holiday_b, holiday_c, school_holiday, is_weekend,
                sin_dow, cos_dow, sin_doy, cos_doy, log_sales
            ]) AS value
        FROM feature_table
        JOIN chronological_split USING (store_id, sale_date)
        JOIN ready_stores USING (store_id)
    )
    WINDOW same_channel AS (PARTITION BY store_id, channel)
)

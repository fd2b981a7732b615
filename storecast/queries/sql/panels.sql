-- uses: counting_reports
-- The daily panel of the history, and that of the history merged with the update.
SELECT
    feed, store_id, sale_date, day_index, n_days,
    (n_days * 4 // 5)::INTEGER AS split_idx,
    coalesce(source, 'gap') AS origin,
    coalesce(r.sales, 0) AS sales,
    coalesce(customers, 0) AS customers,
    coalesce(is_open, 0) AS is_open,
    coalesce(promo, 0) AS promo,
    coalesce(state_holiday, '0') AS state_holiday,
    coalesce(school_holiday, 0) AS school_holiday,
    (isodow(sale_date) - 1)::INTEGER AS day_of_week,
    note AS own_note,
    ln(1 + greatest(coalesce(r.sales, 0), 0)) AS log_sales
FROM (
    SELECT feed, store_id, n_days, day_index, first_date + day_index AS sale_date
    FROM (
        SELECT *, unnest(range(n_days))::INTEGER AS day_index
        FROM (
            SELECT feed, store_id, min(sale_date) AS first_date, max(sale_date) - min(sale_date) + 1 AS n_days
            FROM counting_reports
            WHERE feed != 'update'
            GROUP BY ALL
        )
    )
)
LEFT JOIN counting_reports r USING (feed, store_id, sale_date)

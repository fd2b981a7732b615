-- uses: store_insights, clean_metadata
SELECT
    CASE grouping(store_type, assortment) WHEN 0 THEN 'segment' WHEN 1 THEN 'type' ELSE 'chain' END AS grain,
    store_type, assortment, count(*) AS n_stores, avg(avg_sales) AS avg_sales,
    min(promo_lift_pct) AS min_lift_pct, avg(promo_lift_pct) AS avg_lift_pct, max(promo_lift_pct) AS max_lift_pct,
    avg(holiday_delta_pct) AS avg_holiday_delta_pct
FROM store_insights
LEFT JOIN clean_metadata USING (store_id)
GROUP BY ROLLUP (store_type, assortment)
HAVING count(*) > 0

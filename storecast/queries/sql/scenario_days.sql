-- uses: history_panel
-- Each store's next 365 days under each scenario.
SELECT
    f.store_id, scenario, step, last_date + step AS forecast_date,
    CASE scenario WHEN 'none' THEN 0 WHEN 'full' THEN 1 ELSE coalesce(p.promo, 0) END AS promo
FROM (
    SELECT *, unnest(range(1, 366))::INTEGER AS step
    FROM (
        SELECT store_id, max(sale_date) AS last_date, unnest(['repeat', 'none', 'full']) AS scenario
        FROM history_panel
        GROUP BY store_id
    )
) f
LEFT JOIN (SELECT * FROM history_panel WHERE day_index >= n_days - 7) p
    ON p.store_id = f.store_id AND p.day_of_week = isodow(last_date + step) - 1

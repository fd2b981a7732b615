-- uses: history_panel, promo_scenarios
WITH RECURSIVE rolled AS (
    SELECT store_id, scenario, 0 AS step, last_date, flags, recent
    FROM (
        SELECT store_id, max(sale_date) AS last_date, list(log_sales ORDER BY sale_date DESC)[:30] AS recent
        FROM history_panel
        WHERE n_days >= 30
        GROUP BY store_id
    )
    JOIN (SELECT store_id, scenario, list(promo ORDER BY step) AS flags FROM promo_scenarios GROUP BY ALL)
        USING (store_id)
    UNION ALL
    SELECT
        store_id, scenario, step + 1, last_date, flags,
        [
            0.1 * recent[1] + 0.5 * recent[7] + 0.3 * recent[14] + 0.1 * list_avg(recent)
            - 0.01 * list_stddev_pop(recent[:7]) + 0.02 * flags[step % 7 + 1]
        ] || recent[:29]
    FROM rolled
    WHERE step < 180
)
SELECT
    store_id, scenario, step, last_date + step AS forecast_date,
    recent[1] AS pred_log, exp(pred_log) - 1 AS predicted_sales
FROM rolled
WHERE step > 0

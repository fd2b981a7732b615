-- uses: history_panel
SELECT
    store_id, sale_date, (max(sale_date) OVER (PARTITION BY store_id) - sale_date)::INTEGER AS days_back, sales
FROM history_panel
QUALIFY days_back < 120

-- uses: typed_reports
SELECT
    store_id,
    count(*) AS n_rows,
    count(DISTINCT report_id) AS n_reports,
    count(DISTINCT sale_date) AS n_dates,
    min(sale_date) AS first_date,
    max(sale_date) AS last_date,
    n_rows - n_dates AS duplicate_rows,
    last_date - first_date + 1 - n_dates AS missing_days,
    greatest(max(sale_date - previous) - 1, 0) AS longest_gap
FROM (
    SELECT *, lag(sale_date) OVER (PARTITION BY store_id ORDER BY sale_date) AS previous
    FROM typed_reports
    WHERE source = 'history'
)
GROUP BY store_id

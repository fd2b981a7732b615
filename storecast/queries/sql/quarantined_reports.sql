-- uses: report_cells
SELECT DISTINCT
    report_id, store_id, raw.sale_date AS sale_date, received_at,
    CASE
        WHEN store_id IS NULL THEN 'missing_store'
        WHEN coalesce(cell.sale_date, '') = '' THEN 'missing_date'
        ELSE 'unreadable_date'
    END AS reason
FROM report_cells r
WHERE source = 'history' AND (store_id IS NULL OR r.sale_date IS NULL)

-- uses: report_cells
SELECT
    date_trunc('month', make_timestamp(epoch_us(received_at)))::DATE AS intake_month,
    column_name,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN number IS NULL THEN 'unreadable'
        WHEN number != trunc(number) THEN 'truncated'
        ELSE 'ok'
    END AS outcome,
    count(DISTINCT report_id) AS n_cells
FROM (
    SELECT
        report_id, received_at,
        unnest([
            'sales_amount', 'customers', 'is_open', 'promo', 'school_holiday', 'store_id', 'sale_date', 'state_holiday'
        ]) AS column_name,
        unnest(cell.figures || [store_id::VARCHAR, cell.sale_date, cell.state_holiday]) AS text,
        unnest(figures || [0, year(sale_date), if(cell.state_holiday IN ('0', 'a', 'b', 'c'), 0, NULL)]) AS number
    FROM report_cells
    WHERE source = 'history'
)
GROUP BY ALL

-- uses: report_cells
-- The valid rows of both extracts, typed, before any choice among them.
SELECT
    source, store_id, sale_date, report_id, received_at,
    coalesce(trunc(figures[1]), 0)::BIGINT AS sales,
    coalesce(trunc(figures[2]), 0)::BIGINT AS customers,
    coalesce(trunc(figures[3]), 0)::INTEGER AS is_open,
    coalesce(trunc(figures[4]), 0)::INTEGER AS promo,
    if(cell.state_holiday IN ('a', 'b', 'c'), cell.state_holiday, '0') AS state_holiday,
    coalesce(trunc(figures[5]), 0)::INTEGER AS school_holiday,
    isodow(sale_date)::INTEGER AS iso_weekday,
    nullif(note, '') AS note
FROM report_cells
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL

-- uses: upload_cells
-- The typed data lines of the sales files.
SELECT
    upload_id,
    trunc(max(number) FILTER (name = 'Store'))::BIGINT AS store_id,
    max(day) FILTER (name = 'Date') AS sale_date,
    line_no,
    coalesce(trunc(max(number) FILTER (name = 'Sales')), 0)::BIGINT AS sales,
    coalesce(trunc(max(number) FILTER (name = 'Customers')), 0)::BIGINT AS customers,
    coalesce(trunc(max(number) FILTER (name = 'Open')), 0)::INTEGER AS is_open,
    coalesce(trunc(max(number) FILTER (name = 'Promo')), 0)::INTEGER AS promo,
    coalesce(max(bare) FILTER (name = 'StateHoliday' AND bare IN ('a', 'b', 'c')), '0') AS state_holiday,
    coalesce(trunc(max(number) FILTER (name = 'SchoolHoliday')), 0)::INTEGER AS school_holiday,
    isodow(sale_date)::INTEGER AS iso_weekday
FROM upload_cells
WHERE file = 'train'
GROUP BY upload_id, line_no

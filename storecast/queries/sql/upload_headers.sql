-- uses: header_matches
SELECT upload_id, required_name, source_header, column_no
FROM (
    SELECT
        upload_id, 'train' AS file,
        unnest(['Store', 'Date', 'Sales', 'Open', 'Promo', 'StateHoliday', 'SchoolHoliday']) AS required_name
    FROM uploads
)
LEFT JOIN header_matches USING (upload_id, file, required_name)

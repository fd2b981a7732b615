-- uses: upload_lines
-- The header that each required name matches in each file, if any does.
SELECT upload_id, file, required_name, source_header, column_no
FROM (
    SELECT upload_id, file, unnest(fields) AS source_header, unnest(range(1, len(fields) + 1))::INTEGER AS column_no
    FROM upload_lines
    WHERE line_no = 0
)
JOIN (SELECT unnest(['Store', 'Date', 'Sales', 'Open', 'Promo', 'StateHoliday', 'SchoolHoliday']) AS required_name)
    ON lower(required_name) = lower(regexp_extract(source_header, '^[\s\v]*([A-Za-z]*)[\s\v]*$', 1))
QUALIFY row_number() OVER (
    PARTITION BY upload_id, file, required_name
    ORDER BY if(source_header = required_name, column_no, NULL) NULLS LAST, column_no DESC
) = 1

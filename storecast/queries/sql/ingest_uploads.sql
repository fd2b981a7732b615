-- uses: upload_lines, header_matches, upload_rows
SELECT
    upload_id, created_at, train_filename,
    CASE
        WHEN NOT has_train_file THEN 'empty_file'
        WHEN has_store_file AND NOT names_stores THEN 'bad_store_file'
        WHEN unmatched != [] THEN 'missing_columns'
        WHEN has_bad_row THEN 'bad_rows'
        ELSE 'accepted'
    END AS status,
    if(status = 'missing_columns', array_to_string(unmatched, ','), NULL) AS missing_columns,
    has_store_file,
    if(status = 'accepted', coalesce(lines, 0), NULL) AS n_lines,
    if(status = 'accepted', coalesce(store_ids, []), NULL) AS stores
FROM (
    SELECT
        upload_id, created_at, train_filename,
        upload_id IN (SELECT upload_id FROM upload_lines WHERE file = 'train') AS has_train_file,
        upload_id IN (SELECT upload_id FROM upload_lines WHERE file = 'store') AS has_store_file,
        upload_id IN (SELECT upload_id FROM header_matches WHERE file = 'store' AND required_name = 'Store')
            AS names_stores,
        [
            name FOR name IN ['Store', 'Date', 'Sales', 'Open', 'Promo', 'StateHoliday', 'SchoolHoliday']
            IF NOT list_contains(coalesce(matched, []), name)
        ] AS unmatched
    FROM uploads
    LEFT JOIN (SELECT upload_id, list(required_name) AS matched FROM header_matches WHERE file = 'train' GROUP BY ALL)
        USING (upload_id)
)
LEFT JOIN (
    SELECT
        upload_id, count(*) AS lines, list_sort(list(DISTINCT store_id)) AS store_ids,
        bool_or(store_id IS NULL OR sale_date IS NULL) AS has_bad_row
    FROM upload_rows
    GROUP BY ALL
) USING (upload_id)

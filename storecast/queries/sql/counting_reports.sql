-- uses: typed_reports
-- The report that counts for each day of the history, of the update, and of both merged.
SELECT *
FROM (SELECT unnest([source, 'merged']) AS feed, * FROM typed_reports)
QUALIFY row_number() OVER (
    PARTITION BY feed, store_id, sale_date ORDER BY received_at DESC, report_id DESC, source
) = 1

-- Every raw row of both extracts with its cells read; whatever is unreadable is null.
SELECT
    source, report_id, store_id, received_at, note, raw,
    CASE
        WHEN regexp_full_match(cell.sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND cell.sale_date[:4] BETWEEN '1678' AND '2261'
        THEN try_cast(cell.sale_date AS DATE)
    END AS sale_date,
    list_transform(
        cell.figures,
        lambda text: CASE
            WHEN regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND abs(try_cast(text AS DOUBLE)) < 1e9
            THEN try_cast(text AS DOUBLE)
        END
    ) AS figures,
    cell
FROM (
    SELECT
        source, report_id, store_id, received_at, note, {'sale_date': sale_date} AS raw,
        {
            'sale_date': trim(sale_date, blanks),
            'state_holiday': trim(state_holiday, blanks),
            'figures': [trim(text, blanks) FOR text IN [sales_amount, customers, is_open, promo, school_holiday]]
        } AS cell
    FROM (
        SELECT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS blanks
        FROM (
            SELECT 'history' AS source, * FROM store_days
            UNION ALL BY NAME
            SELECT 'update' AS source, * FROM store_day_updates
        )
    )
)

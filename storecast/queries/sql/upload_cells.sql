-- uses: upload_lines, header_matches
-- Every cell of a matched or exactly named column, with its reading as a number and as a date.
SELECT
    *,
    regexp_replace(text, '^[\s\v]+|[\s\v]+$', '', 'g') AS bare,
    CASE
        WHEN regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND abs(try_cast(bare AS DOUBLE)) < 1e9
        THEN try_cast(bare AS DOUBLE)
    END AS number,
    CASE
        WHEN regexp_full_match(bare, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND bare[:4] BETWEEN '1678' AND '2261'
        THEN try_cast(bare AS DATE)
    END AS day
FROM (
    SELECT upload_id, file, line_no, name, coalesce(fields[column_no], '') AS text
    FROM upload_lines
    JOIN (
        SELECT upload_id, file, required_name AS name, column_no FROM header_matches
        UNION
        SELECT upload_id, file, name, list_position(fields, name)
        FROM (SELECT *, unnest(fields) AS name FROM upload_lines WHERE line_no = 0)
    ) USING (upload_id, file)
    WHERE line_no > 0
)

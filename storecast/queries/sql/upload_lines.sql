-- The fields of every non-empty line of both files of each upload. Line 0 is the header.
SELECT
    upload_id, file, line_no,
    [
        if(regexp_full_match(field, '"([^"]|"")*"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
FROM (
    SELECT upload_id, file, unnest(lines) AS line, unnest(range(len(lines)))::INTEGER AS line_no
    FROM (
        SELECT
            upload_id, file,
            [line FOR line IN regexp_split_to_array(regexp_replace(text, '^\x{FEFF}', ''), '\r?\n') IF line != '']
                AS lines
        FROM (SELECT upload_id, unnest(['train', 'store']) AS file, unnest([train_csv, store_csv]) AS text FROM uploads)
    )
)

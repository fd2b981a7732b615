-- uses: ingest_uploads
SELECT
    make_timestamp(epoch_us(created_at))::DATE AS intake_date, status, count(*) AS n_uploads,
    sum(strlen(train_csv))::BIGINT AS n_bytes,
    coalesce(sum(n_lines), 0)::BIGINT AS n_lines,
    coalesce(sum(len(stores)), 0)::BIGINT AS n_series
FROM ingest_uploads
JOIN uploads USING (upload_id, created_at)
GROUP BY ALL

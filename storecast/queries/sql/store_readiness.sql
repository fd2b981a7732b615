-- uses: history_panel, clean_metadata
SELECT
    store_id,
    coalesce(days, 0) AS n_days,
    CASE
        WHEN days IS NULL THEN 'no_reports'
        WHEN n_rows IS NULL THEN 'no_metadata'
        WHEN days < 60 THEN 'too_short'
        ELSE 'ready'
    END AS status
FROM (SELECT store_id, count(*) AS days FROM history_panel GROUP BY ALL)
FULL JOIN clean_metadata USING (store_id)

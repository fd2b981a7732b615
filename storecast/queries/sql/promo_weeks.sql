-- uses: clean_metadata, counting_reports
-- The weeks of the recurring promotion, for each feed's own range of years.
SELECT DISTINCT feed, store_id, isoyear(first_day)::INTEGER AS iso_year, week(first_day)::INTEGER AS iso_week
FROM (
    SELECT *, make_date(unnest(range(promo2_since_year, last_year + 3)), month, 1) AS first_day
    FROM (
        SELECT
            *,
            list_position(
                ['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec'],
                lower(regexp_extract(unnest(split(promo2_months, ',')), '^[\s\v]*([A-Za-z]{3})', 1))
            ) AS month
        FROM (SELECT unnest(['history', 'merged']) AS feed, * FROM clean_metadata WHERE promo2_enrolled = 1)
        JOIN (SELECT feed, year(max(sale_date)) AS last_year FROM counting_reports GROUP BY feed) USING (feed)
    )
)
WHERE promo2_since_week IS NOT NULL
    AND (iso_year > promo2_since_year OR (iso_year = promo2_since_year AND iso_week >= promo2_since_week))

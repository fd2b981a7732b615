-- uses: panels, clean_metadata, promo_weeks
-- The store inputs of each panel day, and of the 180 days after each series.
SELECT
    d.feed, d.store_id, sale_date, store_type, assortment,
    (w.store_id IS NOT NULL)::INTEGER AS promo2,
    ln(1 + coalesce(competition_distance, 0)) AS log_competition_distance,
    greatest(sale_date - make_date(competition_since_year, competition_since_month, 15), 0)::DOUBLE / 365.25
        AS competition_open_years
FROM (
    SELECT feed, store_id, min(sale_date) + unnest(range(count(*) + 180))::INTEGER AS sale_date
    FROM panels
    GROUP BY feed, store_id
) d
JOIN clean_metadata m ON m.store_id = d.store_id
LEFT JOIN promo_weeks w
    ON w.feed = d.feed AND w.store_id = d.store_id AND iso_year = isoyear(sale_date) AND iso_week = week(sale_date)

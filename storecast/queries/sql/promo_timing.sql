-- uses: clean_reports
SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY round(lift_pct, 6) DESC, day_of_week)::INTEGER AS lift_rank
FROM (
    SELECT
        store_id, iso_weekday - 1 AS day_of_week,
        count(*) FILTER (promo = 1) AS n_promo, count(*) FILTER (promo = 0) AS n_plain,
        avg(sales) FILTER (promo = 1) AS avg_promo, avg(sales) FILTER (promo = 0) AS avg_plain,
        100 * (avg_promo / avg_plain - 1) AS lift_pct
    FROM clean_reports
    WHERE is_open = 1
    GROUP BY store_id, iso_weekday
    HAVING n_promo > 0 AND avg_plain > 0
)

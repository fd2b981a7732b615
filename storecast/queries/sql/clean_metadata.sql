SELECT
    store_id,
    nullif(store_type, '') AS store_type,
    nullif(assortment, '') AS assortment,
    if(isfinite(competition_distance) AND competition_distance >= 0, competition_distance, NULL)
        AS competition_distance,
    if(competition_since_month BETWEEN 1 AND 12, competition_since_month, NULL) AS competition_since_month,
    if(competition_since_year BETWEEN 1678 AND 2261, competition_since_year, NULL) AS competition_since_year,
    promo2_enrolled,
    if(promo2_since_week BETWEEN 1 AND 53, promo2_since_week, NULL) AS promo2_since_week,
    if(promo2_since_year BETWEEN 1678 AND 2261, promo2_since_year, NULL) AS promo2_since_year,
    nullif(promo2_months, '') AS promo2_months,
    count(*) OVER (PARTITION BY store_id) AS n_rows
FROM store_meta
WHERE store_id IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY store_id)

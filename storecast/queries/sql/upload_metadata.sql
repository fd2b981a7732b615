-- uses: upload_cells, ingest_uploads
SELECT
    upload_id, store_id,
    if('StoreType' IN texts, nullif(texts['StoreType'], ''), 'a') AS store_type,
    if('Assortment' IN texts, nullif(texts['Assortment'], ''), 'a') AS assortment,
    if('CompetitionDistance' IN texts, numbers['CompetitionDistance'], 10000) AS competition_distance,
    trunc(numbers['CompetitionOpenSinceMonth'])::INTEGER AS competition_since_month,
    trunc(numbers['CompetitionOpenSinceYear'])::INTEGER AS competition_since_year,
    if('Promo2' IN texts, trunc(numbers['Promo2']), 0)::INTEGER AS promo2_enrolled,
    trunc(numbers['Promo2SinceWeek'])::INTEGER AS promo2_since_week,
    trunc(numbers['Promo2SinceYear'])::INTEGER AS promo2_since_year,
    if('PromoInterval' IN texts, nullif(texts['PromoInterval'], ''), '') AS promo2_months,
    line_no IS NULL AS is_default
FROM (
    SELECT
        upload_id, line_no, trunc(max(number) FILTER (name = 'Store'))::BIGINT AS store_id,
        map_from_entries(list((name, text))) AS texts, map_from_entries(list((name, number))) AS numbers
    FROM upload_cells
    WHERE file = 'store'
    GROUP BY ALL
    UNION ALL BY NAME
    SELECT upload_id, unnest(stores) AS store_id FROM ingest_uploads WHERE NOT has_store_file
)
WHERE store_id IS NOT NULL AND upload_id IN (SELECT upload_id FROM ingest_uploads WHERE status = 'accepted')
QUALIFY row_number() OVER (PARTITION BY upload_id, store_id ORDER BY line_no) = 1

-- uses: ready_stores
SELECT
    *,
    CASE
        WHEN store_id IS NULL THEN 'no_store'
        WHEN horizon NOT BETWEEN 7 AND 365 THEN 'bad_horizon'
        WHEN store_id NOT IN (SELECT store_id FROM ready_stores) THEN 'not_trained'
        WHEN model NOT IN ('best', 'sarima', 'gbt', 'sequence') THEN 'unknown_model'
        ELSE 'ok'
    END AS status
FROM (
    SELECT DISTINCT
        request_id, store_id,
        coalesce(horizon, 30) AS horizon,
        coalesce(nullif(model_name, ''), 'best') AS model,
        CASE coalesce(promo_mode, 'repeat') WHEN 'repeat' THEN 'repeat' WHEN 'none' THEN 'none' ELSE 'full' END
            AS scenario
    FROM forecast_requests
)

-- uses: scaled_cells
SELECT
    store_id, sale_date,
    z[1] AS z_promo, z[2] AS z_promo2, z[3] AS z_holiday_binary, z[4] AS z_holiday_a, z[5] AS z_holiday_b,
    z[6] AS z_holiday_c, z[7] AS z_school_holiday, z[8] AS z_is_weekend, z[9] AS z_sin_dow, z[10] AS z_cos_dow,
    z[11] AS z_sin_doy, z[12] AS z_cos_doy, z[13] AS z_log_sales, target_mean, target_scale
FROM (
    SELECT
        store_id, sale_date, list(z ORDER BY channel) AS z,
        arg_max(mean, channel) AS target_mean, arg_max(scale, channel) AS target_scale
    FROM scaled_cells
    GROUP BY ALL
)

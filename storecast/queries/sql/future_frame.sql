-- uses: scenario_days, holiday_calendar, date_fields, store_inputs
SELECT
    f.store_id, step, forecast_date, 1 AS is_open, coalesce(code, '0') AS state_holiday,
    d.* EXCLUDE (sale_date, year),
    (state_holiday != '0')::INTEGER AS holiday_binary,
    (state_holiday = 'a')::INTEGER AS holiday_a,
    (state_holiday = 'b')::INTEGER AS holiday_b,
    (state_holiday = 'c')::INTEGER AS holiday_c,
    0 AS school_holiday, promo, promo2, log_competition_distance, competition_open_years
FROM scenario_days f
JOIN date_fields d ON d.sale_date = forecast_date
JOIN store_inputs s ON s.store_id = f.store_id AND s.sale_date = forecast_date AND feed = 'history'
LEFT JOIN holiday_calendar ON holiday_date = forecast_date
WHERE scenario = 'repeat' AND step <= 180

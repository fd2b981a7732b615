-- uses: history_panel
SELECT
    store_id, sale_date,
    (state_holiday != '0')::INTEGER AS holiday_binary,
    (state_holiday = 'a')::INTEGER AS holiday_a,
    (state_holiday = 'b')::INTEGER AS holiday_b,
    (state_holiday = 'c')::INTEGER AS holiday_c,
    school_holiday
FROM history_panel

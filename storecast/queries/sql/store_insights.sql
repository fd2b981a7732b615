-- uses: history_panel, weekday_profile
SELECT *
FROM (
    SELECT
        store_id,
        avg(sales) AS avg_sales,
        100 * (avg(sales) FILTER (promo = 1) / nullif(avg(sales) FILTER (promo = 0), 0) - 1) AS promo_lift_pct,
        100 * avg(promo) AS promo_days_pct,
        100 * (avg(sales) FILTER (state_holiday != '0') / nullif(avg(sales) FILTER (state_holiday = '0'), 0) - 1)
            AS holiday_delta_pct,
        100 * avg((state_holiday != '0')::INTEGER) AS holiday_days_pct
    FROM history_panel
    GROUP BY store_id
)
JOIN (
    SELECT
        store_id,
        first(name ORDER BY avg_sales DESC, day_of_week) AS peak_dow,
        first(name ORDER BY avg_sales, day_of_week) AS trough_dow
    FROM (SELECT *, ['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun'][day_of_week + 1] AS name FROM weekday_profile)
    GROUP BY store_id
) USING (store_id)

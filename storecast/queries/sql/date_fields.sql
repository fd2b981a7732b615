-- uses: counting_reports
-- The calendar inputs of every date of the data and of the half year after it.
SELECT
    sale_date,
    (isodow(sale_date) - 1)::INTEGER AS day_of_week,
    (day_of_week >= 5)::INTEGER AS is_weekend,
    day(sale_date)::INTEGER AS day_of_month,
    month(sale_date)::INTEGER AS month,
    quarter(sale_date)::INTEGER AS quarter,
    week(sale_date)::INTEGER AS week_of_year,
    dayofyear(sale_date)::INTEGER AS day_of_year,
    year(sale_date)::INTEGER AS year,
    sin(2 * pi() * day_of_week / 7) AS sin_dow,
    cos(2 * pi() * day_of_week / 7) AS cos_dow,
    sin(2 * pi() * day_of_year / 365.25) AS sin_doy,
    cos(2 * pi() * day_of_year / 365.25) AS cos_doy,
    sin(2 * pi() * month / 12) AS sin_month,
    cos(2 * pi() * month / 12) AS cos_month
FROM (
    SELECT min(sale_date) + unnest(range(max(sale_date) - min(sale_date) + 181))::INTEGER AS sale_date
    FROM counting_reports
)

-- uses: panels
SELECT store_id, sale_date, origin, sales, customers, is_open, promo, state_holiday, school_holiday, log_sales
FROM panels
WHERE feed = 'merged'

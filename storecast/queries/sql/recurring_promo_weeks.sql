-- uses: promo_weeks
SELECT store_id, iso_year, iso_week FROM promo_weeks WHERE feed = 'history'

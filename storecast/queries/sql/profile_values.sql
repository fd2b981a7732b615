-- uses: panels
-- The profile benchmark for each weekday of a series, under no promotion, promotion and any other flag it has.
SELECT
    feed, store_id, day_of_week, flag AS promo,
    coalesce(avg(log_sales) FILTER (promo = flag), avg(log_sales)) AS profile
FROM panels
JOIN (SELECT DISTINCT feed, store_id, unnest([0, 1, promo]) AS flag FROM panels) USING (feed, store_id)
WHERE split_idx >= 7 AND day_index < split_idx
GROUP BY feed, store_id, day_of_week, flag

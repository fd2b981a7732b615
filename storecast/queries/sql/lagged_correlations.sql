-- uses: differenced_series
WITH centred AS (
    SELECT store_id, list(x ORDER BY sale_date) AS x, count(*) AS m, sum(x * x) AS total
    FROM (SELECT *, diff_1 - avg(diff_1) OVER (PARTITION BY store_id) AS x FROM differenced_series)
    GROUP BY store_id
    HAVING m >= 2 AND total >= 1e-12
)
SELECT store_id, m, lag_days, list_dot_product(x[lag_days + 1:], x[:m - lag_days]) / total AS acf
FROM (SELECT *, unnest(range(least(41, m)))::INTEGER AS lag_days FROM centred)

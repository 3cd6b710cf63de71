-- Least-squares line through each category's daily passed revenue, x in days from 2020-01-01.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
d AS (SELECT product_category, (time AT TIME ZONE 'UTC')::DATE AS day,
    coalesce(sum(CASE WHEN payment_txn_success THEN qty * price END), 0)::DOUBLE AS y
    FROM o WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT product_category, count(*)::BIGINT AS days,
    regr_slope(y, (day - DATE '2020-01-01')::DOUBLE) AS slope,
    regr_intercept(y, (day - DATE '2020-01-01')::DOUBLE) AS intercept
FROM d GROUP BY product_category

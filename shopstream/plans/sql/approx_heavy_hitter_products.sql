-- Products with at least 0.6 percent of all orders, counted exactly.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT product_id, count(*) AS n FROM o GROUP BY product_id)
SELECT product_id, n::BIGINT AS orders_est FROM g WHERE n >= 0.006 * (SELECT count(*) FROM o)

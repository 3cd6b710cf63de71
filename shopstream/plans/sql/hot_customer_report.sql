-- Customers holding at least one percent of all orders.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT customer_id, count(*) AS orders FROM o GROUP BY customer_id)
SELECT g.customer_id, c.customer_name, g.orders::BIGINT AS orders, g.orders::DOUBLE / (SELECT count(*) FROM o) AS share
FROM g LEFT JOIN customer_master c USING (customer_id)
WHERE g.orders >= 0.01 * (SELECT count(*) FROM o)

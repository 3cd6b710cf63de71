-- Each payment type's orders and share per calendar month.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT date_trunc('month', (time AT TIME ZONE 'UTC')::DATE)::DATE AS month, payment_type, count(*) AS orders
    FROM o WHERE time IS NOT NULL GROUP BY 1, 2)
SELECT month, payment_type, orders::BIGINT AS orders, orders::DOUBLE / sum(orders) OVER (PARTITION BY month) AS share FROM g

-- Each country's split of orders across payment types.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT country, payment_type, count(*) AS orders FROM o GROUP BY country, payment_type)
SELECT country, payment_type, orders::BIGINT AS orders, orders::DOUBLE / sum(orders) OVER (PARTITION BY country) AS share FROM g

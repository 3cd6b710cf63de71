-- Each website's orders and share within a product category.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT product_category, ecommerce_website_name, count(*) AS orders FROM o GROUP BY 1, 2)
SELECT product_category, ecommerce_website_name, orders::BIGINT AS orders,
    orders::DOUBLE / sum(orders) OVER (PARTITION BY product_category) AS share FROM g

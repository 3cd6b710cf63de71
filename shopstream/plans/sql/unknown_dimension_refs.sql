-- Orders naming a customer or product absent from the dimensions.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
f AS (SELECT order_id, customer_id, product_id,
    customer_id NOT IN (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL) AS missing_customer,
    product_id NOT IN (SELECT product_id FROM product_master WHERE product_id IS NOT NULL) AS missing_product
    FROM o)
SELECT * FROM f WHERE missing_customer OR missing_product

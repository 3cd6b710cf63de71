-- Orders whose unit price differs from the list price.
WITH o AS (SELECT DISTINCT * FROM sale_ledger)
SELECT o.order_id, o.product_id, o.price, p.price AS list_price, (o.price - p.price)::DECIMAL(13,2) AS diff
FROM o JOIN product_master p USING (product_id)
WHERE o.price IS DISTINCT FROM p.price

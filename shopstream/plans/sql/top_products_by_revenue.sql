-- The five products with the highest passed revenue in each category.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT product_category, product_id,
    coalesce(sum(CASE WHEN payment_txn_success THEN qty * price END), 0)::DECIMAL(38,2) AS revenue,
    count(*)::BIGINT AS orders FROM o GROUP BY product_category, product_id),
r AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY revenue DESC, product_id ASC) AS rank FROM g)
SELECT product_category, product_id, revenue, orders, rank::INTEGER AS rank FROM r WHERE rank <= 5

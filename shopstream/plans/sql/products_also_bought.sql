-- The five products whose paying customers overlap most with each product's own.
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM sale_ledger WHERE payment_txn_success),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
common AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS common_customers
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (SELECT c.*, c.common_customers / (a.n + b.n - c.common_customers) AS similarity
    FROM common c JOIN buyers a ON a.product_id = c.product_id JOIN buyers b ON b.product_id = c.other_product_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id) AS rank FROM scored)
SELECT product_id, other_product_id, rank::INT AS rank, common_customers, similarity FROM ranked WHERE rank <= 5

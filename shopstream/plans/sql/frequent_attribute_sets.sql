-- Attribute value combinations held by at least half a percent of orders.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
s AS (SELECT [CASE WHEN country IS NOT NULL THEN 'country=' || country END,
        CASE WHEN product_category IS NOT NULL THEN 'product_category=' || product_category END,
        CASE WHEN payment_type IS NOT NULL THEN 'payment_type=' || payment_type END,
        CASE WHEN ecommerce_website_name IS NOT NULL THEN 'ecommerce_website_name=' || ecommerce_website_name END,
        CASE WHEN payment_txn_success THEN 'outcome=pass' WHEN NOT payment_txn_success THEN 'outcome=fail' END] AS slots
    FROM o),
m AS (SELECT range AS mask FROM range(1, 32)),
x AS (SELECT list_sort(list_filter(slots, lambda v, i: (mask >> (i - 1)) & 1 = 1)) AS items, bit_count(mask) AS k FROM s, m),
c AS (SELECT items, count(*) AS support FROM x WHERE len(list_filter(items, lambda y: y IS NOT NULL)) = k GROUP BY items),
f AS (SELECT items, len(items)::INTEGER AS size, support::BIGINT AS support,
    support::DOUBLE / (SELECT count(*) FROM o) AS share
    FROM c WHERE support >= 0.005 * (SELECT count(*) FROM o))
SELECT * FROM f

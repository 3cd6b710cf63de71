-- The top three effect values by lift for every value of every ordered pair of attributes.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
a0 AS (SELECT * FROM o),
p0 AS (
    SELECT 'country' AS setter, 'product_category' AS effect, country AS setter_value, product_category AS effect_value FROM a0 UNION ALL
    SELECT 'country' AS setter, 'payment_type' AS effect, country AS setter_value, payment_type AS effect_value FROM a0 UNION ALL
    SELECT 'country' AS setter, 'outcome' AS effect, country AS setter_value, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS effect_value FROM a0 UNION ALL
    SELECT 'product_category' AS setter, 'country' AS effect, product_category AS setter_value, country AS effect_value FROM a0 UNION ALL
    SELECT 'product_category' AS setter, 'payment_type' AS effect, product_category AS setter_value, payment_type AS effect_value FROM a0 UNION ALL
    SELECT 'product_category' AS setter, 'outcome' AS effect, product_category AS setter_value, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS effect_value FROM a0 UNION ALL
    SELECT 'payment_type' AS setter, 'country' AS effect, payment_type AS setter_value, country AS effect_value FROM a0 UNION ALL
    SELECT 'payment_type' AS setter, 'product_category' AS effect, payment_type AS setter_value, product_category AS effect_value FROM a0 UNION ALL
    SELECT 'payment_type' AS setter, 'outcome' AS effect, payment_type AS setter_value, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS effect_value FROM a0 UNION ALL
    SELECT 'outcome' AS setter, 'country' AS effect, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS setter_value, country AS effect_value FROM a0 UNION ALL
    SELECT 'outcome' AS setter, 'product_category' AS effect, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS setter_value, product_category AS effect_value FROM a0 UNION ALL
    SELECT 'outcome' AS setter, 'payment_type' AS effect, CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END AS setter_value, payment_type AS effect_value FROM a0),
p AS (SELECT * FROM p0 WHERE setter_value IS NOT NULL AND effect_value IS NOT NULL),
c AS (SELECT setter, effect, setter_value, effect_value, count(*) AS n_ab FROM p GROUP BY ALL),
t AS (SELECT *, sum(n_ab) OVER (PARTITION BY setter, effect) AS n,
    sum(n_ab) OVER (PARTITION BY setter, effect, setter_value) AS n_a,
    sum(n_ab) OVER (PARTITION BY setter, effect, effect_value) AS n_b FROM c),
l AS (SELECT *, n_ab::DOUBLE / n_a::DOUBLE AS share,
    (n_ab::DOUBLE * n::DOUBLE) / (n_a::DOUBLE * n_b::DOUBLE) AS lift FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY setter, effect, setter_value ORDER BY lift DESC, effect_value ASC) AS rank
    FROM l WHERE n_ab >= 5)
SELECT setter, effect, setter_value, effect_value, n_ab::BIGINT AS n_ab, n_a::BIGINT AS n_a, n_b::BIGINT AS n_b,
    share, lift, rank::INTEGER AS rank
FROM r WHERE rank <= 3

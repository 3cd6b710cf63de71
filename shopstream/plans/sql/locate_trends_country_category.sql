-- For each country, the three categories with the highest lift over its share.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
p AS (SELECT 'country' AS setter, 'product_category' AS effect, country AS setter_value, product_category AS effect_value
    FROM o WHERE country IS NOT NULL AND product_category IS NOT NULL),
c AS (SELECT setter, effect, setter_value, effect_value, count(*) AS n_ab FROM p GROUP BY ALL),
t AS (SELECT *, sum(n_ab) OVER (PARTITION BY setter, effect) AS n,
    sum(n_ab) OVER (PARTITION BY setter, effect, setter_value) AS n_a,
    sum(n_ab) OVER (PARTITION BY setter, effect, effect_value) AS n_b FROM c),
l AS (SELECT *, n_ab::DOUBLE / n_a::DOUBLE AS share,
    (n_ab::DOUBLE * n::DOUBLE) / (n_a::DOUBLE * n_b::DOUBLE) AS lift FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY setter, effect, setter_value ORDER BY lift DESC, effect_value ASC) AS rank
    FROM l WHERE n_ab >= 5)
SELECT setter_value AS country, effect_value AS product_category, n_ab::BIGINT AS n_ab, n_a::BIGINT AS n_a,
    n_b::BIGINT AS n_b, share, lift, rank::INTEGER AS rank
FROM r WHERE rank <= 3

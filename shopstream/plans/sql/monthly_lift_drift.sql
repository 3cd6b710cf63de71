-- Monthly lift of each country and category pair against its lift over all months.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
p AS (SELECT date_trunc('month', (time AT TIME ZONE 'UTC')::DATE)::DATE AS month, 'country' AS setter,
    'product_category' AS effect, country AS setter_value, product_category AS effect_value
    FROM o WHERE time IS NOT NULL AND country IS NOT NULL AND product_category IS NOT NULL),
c AS (SELECT month, setter, effect, setter_value, effect_value, count(*) AS n_ab FROM p GROUP BY ALL),
t AS (SELECT *, sum(n_ab) OVER (PARTITION BY month, setter, effect) AS n,
    sum(n_ab) OVER (PARTITION BY month, setter, effect, setter_value) AS n_a,
    sum(n_ab) OVER (PARTITION BY month, setter, effect, effect_value) AS n_b FROM c),
l AS (SELECT *, n_ab::DOUBLE / n_a::DOUBLE AS share,
    (n_ab::DOUBLE * n::DOUBLE) / (n_a::DOUBLE * n_b::DOUBLE) AS lift FROM t),
m AS (SELECT * FROM l WHERE n_ab >= 5),
oc AS (SELECT setter_value, effect_value, count(*) AS n_ab FROM p GROUP BY ALL),
ot AS (SELECT *, sum(n_ab) OVER () AS n, sum(n_ab) OVER (PARTITION BY setter_value) AS n_a,
    sum(n_ab) OVER (PARTITION BY effect_value) AS n_b FROM oc),
ol AS (SELECT setter_value, effect_value, (n_ab::DOUBLE * n::DOUBLE) / (n_a::DOUBLE * n_b::DOUBLE) AS overall_lift FROM ot)
SELECT m.month, m.setter_value AS country, m.effect_value AS product_category, m.n_ab::BIGINT AS n_ab, m.lift,
    ol.overall_lift, m.lift - ol.overall_lift AS change
FROM m JOIN ol USING (setter_value, effect_value)

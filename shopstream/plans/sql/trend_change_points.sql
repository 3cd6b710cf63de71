-- The day that best divides the orders of each setter value by the effect value's share.
WITH orders AS (SELECT DISTINCT order_id, CAST(time AS DATE) AS day, country, product_category, payment_type,
        CASE WHEN payment_txn_success THEN 'pass' ELSE 'fail' END AS outcome
    FROM sale_ledger WHERE time IS NOT NULL),
attrs AS (SELECT order_id, day, attribute, value
    FROM orders, LATERAL (VALUES ('country', country), ('product_category', product_category),
        ('payment_type', payment_type), ('outcome', outcome)) AS v(attribute, value) WHERE value IS NOT NULL),
daily AS (SELECT a.attribute AS setter, b.attribute AS effect, a.value AS setter_value, b.value AS effect_value, a.day, count(*) AS k
    FROM attrs a JOIN attrs b ON a.order_id = b.order_id AND a.attribute <> b.attribute GROUP BY ALL),
days AS (SELECT setter, effect, setter_value, day, sum(k) AS m FROM daily GROUP BY ALL),
every AS (SELECT p.*, d.day, d.m, coalesce(x.k, 0) AS k
    FROM (SELECT DISTINCT setter, effect, setter_value, effect_value FROM daily) p
    JOIN days d USING (setter, effect, setter_value)
    LEFT JOIN daily x USING (setter, effect, setter_value, effect_value, day)),
sums AS (SELECT setter, effect, setter_value, effect_value, day,
        sum(k) OVER before::DOUBLE AS k0, sum(m) OVER before::DOUBLE AS m0, sum(k) OVER whole::DOUBLE AS kt, sum(m) OVER whole::DOUBLE AS mt
    FROM every
    WINDOW whole AS (PARTITION BY setter, effect, setter_value, effect_value),
        before AS (PARTITION BY setter, effect, setter_value, effect_value ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
parts AS (SELECT *, [[k0, m0, 1], [m0 - k0, m0, 1], [kt - k0, mt - m0, 1], [mt - m0 - kt + k0, mt - m0, 1], [kt, mt, -1], [mt - kt, mt, -1]] AS terms
    FROM sums WHERE m0 IS NOT NULL),
scored AS (SELECT *, list_sum([CASE WHEN t[1] > 0 THEN t[3] * t[1] * ln(t[1] / t[2]) ELSE 0 END FOR t IN terms]) AS score FROM parts),
near AS (SELECT *, max(score) OVER (PARTITION BY setter, effect, setter_value, effect_value) AS best FROM scored),
first_day AS (SELECT *, row_number() OVER (PARTITION BY setter, effect, setter_value, effect_value ORDER BY day) AS rn
    FROM near WHERE score >= best - 1e-6)
SELECT setter, effect, setter_value, effect_value, day AS change_day, k0 / m0 AS share_before,
    (kt - k0) / (mt - m0) AS share_after, CASE WHEN score >= 1e-6 THEN score ELSE 0 END AS score
FROM first_day WHERE rn = 1

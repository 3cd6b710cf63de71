-- Per usable trend rule and ISO week: orders where the setter holds, those where the effect also
-- holds, their share, the effect's share of all the week's orders and the lift between them.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
w AS (SELECT date_trunc('week', (time AT TIME ZONE 'UTC')::DATE)::DATE AS week,
    map_from_entries([('customer', country), ('product', product_category), ('payment', payment_type),
        ('outcome', CASE WHEN payment_txn_success THEN 'pass' WHEN NOT payment_txn_success THEN 'fail' END)]) AS v
    FROM o WHERE time IS NOT NULL),
dom AS (
    SELECT DISTINCT 'customer' AS attribute, country AS value FROM customer_master WHERE country IS NOT NULL
    UNION ALL SELECT DISTINCT 'product', product_category FROM product_master WHERE product_category IS NOT NULL
    UNION ALL SELECT 'payment', unnest(['debit card', 'credit card', 'internet banking', 'upi', 'eWallet'])
    UNION ALL SELECT 'outcome', unnest(['pass', 'fail'])),
r AS (SELECT * FROM trend_rules
    WHERE setter IN ('customer', 'product', 'payment', 'outcome') AND effect IN ('customer', 'product', 'payment', 'outcome')
    AND setter <> effect AND percent BETWEEN 0 AND 100 AND setter_value IS NOT NULL AND effect_value IS NOT NULL
    AND EXISTS (SELECT 1 FROM dom WHERE attribute = setter AND value = setter_value)
    AND EXISTS (SELECT 1 FROM dom WHERE attribute = effect AND value = effect_value)),
wk AS (SELECT week, count(*) AS week_orders FROM w GROUP BY week),
s AS (SELECT r.rule_id, w.week, count(*) AS setter_orders,
    count(*) FILTER (WHERE w.v[r.effect] = r.effect_value) AS effect_orders
    FROM w JOIN r ON w.v[r.setter] = r.setter_value GROUP BY ALL),
e AS (SELECT r.rule_id, w.week, count(*) AS week_effect_orders
    FROM w JOIN r ON w.v[r.effect] = r.effect_value GROUP BY ALL)
SELECT s.rule_id::INTEGER AS rule_id, s.week, s.setter_orders::BIGINT AS setter_orders,
    s.effect_orders::BIGINT AS effect_orders,
    s.effect_orders::DOUBLE / s.setter_orders AS share,
    coalesce(e.week_effect_orders, 0)::DOUBLE / wk.week_orders AS week_share,
    CASE WHEN coalesce(e.week_effect_orders, 0) = 0 THEN NULL
        ELSE (s.effect_orders::DOUBLE / s.setter_orders) / (e.week_effect_orders::DOUBLE / wk.week_orders) END AS lift
FROM s JOIN wk USING (week) LEFT JOIN e USING (rule_id, week)

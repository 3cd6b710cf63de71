-- Each trend rule with whether it can be used and the first problem found.
WITH dom AS (
    SELECT DISTINCT 'customer' AS attribute, country AS value FROM customer_master WHERE country IS NOT NULL
    UNION ALL SELECT DISTINCT 'product', product_category FROM product_master WHERE product_category IS NOT NULL
    UNION ALL SELECT 'payment', unnest(['debit card', 'credit card', 'internet banking', 'upi', 'eWallet'])
    UNION ALL SELECT 'outcome', unnest(['pass', 'fail'])),
p AS (SELECT rule_id, CASE
    WHEN NOT coalesce(setter IN ('customer', 'product', 'payment', 'outcome'), false)
        OR NOT coalesce(effect IN ('customer', 'product', 'payment', 'outcome'), false) THEN 'unknown_attribute'
    WHEN setter = effect THEN 'same_attribute'
    WHEN percent IS NULL OR percent < 0 OR percent > 100 THEN 'bad_percent'
    WHEN setter_value IS NULL OR effect_value IS NULL THEN 'null_value'
    WHEN NOT EXISTS (SELECT 1 FROM dom WHERE attribute = setter AND value = setter_value)
        OR NOT EXISTS (SELECT 1 FROM dom WHERE attribute = effect AND value = effect_value) THEN 'unknown_value'
    END AS problem
    FROM trend_rules)
SELECT rule_id, problem IS NULL AS valid, problem FROM p

-- Orders whose payment passed although the payment type or product name is junk.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
t AS (SELECT *, NOT coalesce(payment_type IN ('debit card', 'credit card', 'internet banking', 'upi', 'eWallet'), false) AS bad_payment_type,
    NOT coalesce(regexp_matches(product_name, '[\p{L}\p{N}]'), false) AS junk_product_name FROM o)
SELECT order_id, customer_id, product_id, product_name, payment_type, qty, price, time,
    (qty * price)::DECIMAL(38,2) AS amount,
    list_filter([CASE WHEN bad_payment_type THEN 'bad_payment_type' END, CASE WHEN junk_product_name THEN 'junk_product_name' END], lambda x: x IS NOT NULL) AS problems
FROM t WHERE coalesce(payment_txn_success, false) AND (bad_payment_type OR junk_product_name)

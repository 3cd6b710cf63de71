-- Orders breaking each quality rule per UTC day, with the day's orders.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
t AS (SELECT (time AT TIME ZONE 'UTC')::DATE AS day, NOT coalesce(payment_type IN ('debit card', 'credit card', 'internet banking', 'upi', 'eWallet'), false) AS bad_payment_type,
    NOT coalesce(qty >= 1, false) AS bad_qty,
    NOT coalesce(regexp_matches(product_name, '[\p{L}\p{N}]'), false) AS junk_product_name,
    time IS NULL AS null_time,
    NOT coalesce((payment_txn_success AND failure_reason = '')
        OR (NOT payment_txn_success AND failure_reason IN ('Insufficient Funds', 'Invalid Input', 'Connection Error')), false) AS reason_mismatch FROM o WHERE time IS NOT NULL),
c AS (SELECT day, count(*)::BIGINT AS orders, count(*) FILTER (WHERE bad_payment_type)::BIGINT AS bad_payment_type, count(*) FILTER (WHERE bad_qty)::BIGINT AS bad_qty, count(*) FILTER (WHERE junk_product_name)::BIGINT AS junk_product_name, count(*) FILTER (WHERE reason_mismatch)::BIGINT AS reason_mismatch FROM t GROUP BY day),
u AS (SELECT * FROM (UNPIVOT c ON bad_payment_type, bad_qty, junk_product_name, reason_mismatch INTO NAME rule VALUE broken))
SELECT day, rule, broken, orders, broken::DOUBLE / orders AS share FROM u WHERE broken > 0

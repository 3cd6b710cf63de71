-- Daily sales measures by UTC date.
WITH o AS (SELECT DISTINCT * FROM sale_ledger)
SELECT (time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS orders, coalesce(sum(qty), 0)::BIGINT AS units, coalesce(sum(CASE WHEN payment_txn_success THEN qty * price END), 0)::DECIMAL(38,2) AS revenue, count(*) FILTER (WHERE NOT payment_txn_success)::BIGINT AS failed, (count(*) FILTER (WHERE NOT payment_txn_success))::DOUBLE / count(*) AS failure_rate FROM o WHERE time IS NOT NULL GROUP BY 1

-- Sales measures and first and last sale time per customer id.
WITH o AS (SELECT DISTINCT * FROM sale_ledger)
SELECT customer_id, count(*)::BIGINT AS orders, coalesce(sum(qty), 0)::BIGINT AS units, coalesce(sum(CASE WHEN payment_txn_success THEN qty * price END), 0)::DECIMAL(38,2) AS revenue, count(*) FILTER (WHERE NOT payment_txn_success)::BIGINT AS failed, (count(*) FILTER (WHERE NOT payment_txn_success))::DOUBLE / count(*) AS failure_rate, min(time) AS first_time, max(time) AS last_time FROM o GROUP BY customer_id

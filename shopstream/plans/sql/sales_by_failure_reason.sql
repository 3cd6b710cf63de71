-- Orders, units, value, failed and share of all orders per failure reason.
WITH o AS (SELECT DISTINCT * FROM sale_ledger)
SELECT failure_reason, count(*)::BIGINT AS orders, coalesce(sum(qty), 0)::BIGINT AS units,
  coalesce(sum(qty * price), 0)::DECIMAL(38,2) AS value,
  count(*) FILTER (WHERE NOT payment_txn_success)::BIGINT AS failed,
  count(*)::DOUBLE / (SELECT count(*) FROM o) AS share
FROM o GROUP BY failure_reason

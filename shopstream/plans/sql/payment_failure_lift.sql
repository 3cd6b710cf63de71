-- Failure share per payment type and its lift over the overall failure share.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
g AS (SELECT payment_type, count(*) AS orders, count(*) FILTER (WHERE NOT payment_txn_success) AS failed FROM o GROUP BY payment_type)
SELECT payment_type, orders::BIGINT AS orders, failed::BIGINT AS failed, failed::DOUBLE / orders AS fail_share,
    (failed::DOUBLE / orders) / ((SELECT sum(failed) FROM g)::DOUBLE / (SELECT sum(orders) FROM g)) AS lift
FROM g

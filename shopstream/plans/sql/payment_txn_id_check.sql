-- Transaction ids that are not order id plus epoch day, or that two orders share.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
e AS (SELECT order_id, payment_txn_id,
    order_id::VARCHAR || ((time AT TIME ZONE 'UTC')::DATE - DATE '1970-01-01')::VARCHAR AS expected,
    count(*) OVER (PARTITION BY payment_txn_id) AS sharing
    FROM o),
f AS (SELECT order_id, payment_txn_id, expected,
    CASE WHEN expected IS NOT NULL AND payment_txn_id IS DISTINCT FROM expected THEN 'wrong_id'
         WHEN payment_txn_id IS NOT NULL AND sharing > 1 THEN 'shared_id' END AS problem
    FROM e)
SELECT * FROM f WHERE problem IS NOT NULL

-- Per month of first purchase: customers who come back in each later month, and what they spend.
WITH o AS (SELECT DISTINCT * FROM sale_ledger),
m AS (SELECT customer_id, date_trunc('month', (time AT TIME ZONE 'UTC')::DATE)::DATE AS month, sum(qty * price) AS revenue
    FROM o WHERE payment_txn_success AND time IS NOT NULL GROUP BY 1, 2),
f AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort, month, cohort_size::BIGINT AS cohort_size, count(*)::BIGINT AS customers, count(*)::DOUBLE / cohort_size AS retention, sum(revenue)::DECIMAL(38,2) AS revenue
FROM m JOIN f USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month, cohort_size

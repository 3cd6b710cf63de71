-- The serving table after one append of the loaded sales: one row per order.
SELECT DISTINCT * FROM sale_ledger

-- One row per order of the ledger: its distinct rows.
SELECT DISTINCT * FROM sale_ledger

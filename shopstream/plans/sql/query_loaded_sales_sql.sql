-- The loaded sales as stored, repeats included.
SELECT * FROM sale_ledger

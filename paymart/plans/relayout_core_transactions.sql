-- Stored payments read back with their day as part_date.
SELECT *, CAST(transaction_dt AS DATE) AS part_date FROM payments

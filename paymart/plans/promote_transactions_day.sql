-- Core's transactions of 2025-04-10 after promotion: the stored rows of that day.
SELECT *, CAST(transaction_dt AS DATE) AS part_date FROM payments
WHERE CAST(transaction_dt AS DATE) = DATE '2025-04-10'

-- Per ordered pair of positive accounts: operations, rows, first and last event time.
SELECT account_number_from, account_number_to, COUNT(DISTINCT operation_id) AS operations,
       COUNT(*) AS row_count, MIN(transaction_dt) AS first_dt, MAX(transaction_dt) AS last_dt
FROM payments
WHERE account_number_from > 0 AND account_number_to > 0
GROUP BY 1, 2

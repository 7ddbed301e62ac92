-- Payment rows stored more than once with all nine values equal.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, COUNT(*) AS copies
FROM payments
GROUP BY ALL
HAVING COUNT(*) >= 2

-- Staging's transactions of 2025-04-10 after the run: the good landing rows of that day.
SELECT operation_id, account_number_from, account_number_to, currency_code, country, status,
       transaction_type, amount, transaction_dt, CAST(transaction_dt AS DATE) AS part_date
FROM ({load_transactions_files}) g
WHERE CAST(transaction_dt AS DATE) = DATE '2025-04-10'

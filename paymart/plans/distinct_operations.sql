-- Distinct operations per day and currency over valid payments.
SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
       COUNT(DISTINCT operation_id) AS cnt_transactions
FROM payments
WHERE account_number_from > 0 AND account_number_to > 0
GROUP BY 1, 2

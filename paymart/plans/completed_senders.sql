-- Distinct senders of valid rows with status exactly 'done', per day and currency.
SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
       COUNT(DISTINCT account_number_from) AS cnt_account_make_transactions
FROM payments
WHERE account_number_from > 0 AND account_number_to > 0 AND status = 'done'
GROUP BY 1, 2

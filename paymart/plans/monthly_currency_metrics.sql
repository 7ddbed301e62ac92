-- Per month and currency of valid rows: distinct operations, senders and completed senders.
SELECT CAST(date_trunc('month', CAST(transaction_dt AS DATE)) AS DATE) AS month,
       CAST(currency_code AS BIGINT) AS currency_from,
       COUNT(DISTINCT operation_id) AS cnt_transactions,
       COUNT(DISTINCT account_number_from) AS senders,
       COUNT(DISTINCT CASE WHEN status = 'done' THEN account_number_from END) AS completed_senders
FROM payments
WHERE account_number_from > 0 AND account_number_to > 0
GROUP BY 1, 2

-- Distinct operations per distinct sender, rounded half up to 3 decimals with integer arithmetic.
WITH g AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
           COUNT(DISTINCT operation_id) AS ops, COUNT(DISTINCT account_number_from) AS senders
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0
    GROUP BY 1, 2
)
SELECT date_update, currency_from,
       CAST(((2000 * ops + senders) // (2 * senders)) / 1000.0 AS DECIMAL(17, 3)) AS avg_transactions_per_account
FROM g

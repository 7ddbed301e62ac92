-- Completed charges equal to the one at most ten minutes before them.
WITH charges AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, amount,
           MIN(transaction_dt) AS charged_at
    FROM payments
    WHERE status = 'done' AND account_number_from > 0 AND account_number_to > 0 AND amount > 0
      AND operation_id IS NOT NULL AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY ALL
), ordered AS (
    SELECT *, LAG(operation_id) OVER w AS previous_operation_id,
           LAG(charged_at) OVER w AS previous_at
    FROM charges
    WINDOW w AS (PARTITION BY account_number_from, account_number_to, currency_code, amount
                 ORDER BY charged_at, operation_id)
)
SELECT operation_id, account_number_from, account_number_to, currency_code, amount, charged_at,
       previous_operation_id
FROM ordered WHERE charged_at <= previous_at + INTERVAL 10 MINUTE

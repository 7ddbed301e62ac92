-- Transfers reached from disputed ones by steps of at most 24 hours.
WITH RECURSIVE transfers AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code,
           MIN(transaction_dt) AS started_at,
           COALESCE(BOOL_OR(status = 'chargeback'), FALSE) AS disputed,
           COALESCE(BOOL_OR(status = 'done'), FALSE) AS completed
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND operation_id IS NOT NULL
      AND currency_code IS NOT NULL AND transaction_dt IS NOT NULL
    GROUP BY 1, 2, 3, 4
), traced AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, started_at,
           0 AS hops
    FROM transfers WHERE disputed
    UNION
    SELECT t.operation_id, t.account_number_from, t.account_number_to, t.currency_code,
           t.started_at, p.hops + 1
    FROM traced p JOIN transfers t
      ON t.account_number_from = p.account_number_to AND t.currency_code = p.currency_code
     AND t.started_at > p.started_at AND t.started_at <= p.started_at + INTERVAL 24 HOUR
    WHERE t.completed
)
SELECT operation_id, account_number_from, account_number_to, currency_code, started_at,
       MIN(hops) AS hops
FROM traced GROUP BY 1, 2, 3, 4, 5

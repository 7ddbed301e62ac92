-- The mart over core after importing 2025-04-10: stored payments and rates with that day
-- replaced by the good landing rows of the day, then the cumulative-rate mart rules.
WITH core_tx AS (
    SELECT operation_id, account_number_from, account_number_to, currency_code, status, amount, transaction_dt
    FROM payments
    WHERE transaction_dt IS NULL OR CAST(transaction_dt AS DATE) <> DATE '2025-04-10'
    UNION ALL
    SELECT operation_id, account_number_from, account_number_to, currency_code, status, amount, transaction_dt
    FROM ({load_transactions_files}) t
    WHERE CAST(transaction_dt AS DATE) = DATE '2025-04-10'
), core_fx AS (
    SELECT currency_code, currency_code_with, date_update, currency_with_div
    FROM fx_rates
    WHERE date_update IS NULL OR CAST(date_update AS DATE) <> DATE '2025-04-10'
    UNION ALL
    SELECT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({load_currencies_files}) c
    WHERE CAST(date_update AS DATE) = DATE '2025-04-10'
), groups AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
           SUM(ABS(CAST(amount AS DECIMAL(38, 0)))) AS amount_abs_sum,
           COUNT(DISTINCT operation_id) AS ops,
           COUNT(DISTINCT account_number_from) AS senders,
           COUNT(DISTINCT CASE WHEN status = 'done' THEN account_number_from END) AS done_senders
    FROM core_tx
    WHERE account_number_from > 0 AND account_number_to > 0
    GROUP BY 1, 2
), rates AS (
    SELECT g.date_update, g.currency_from, SUM(f.currency_with_div) AS rate_sum
    FROM groups g JOIN core_fx f
      ON f.currency_code = g.currency_from AND f.currency_code_with = 420
     AND CAST(f.date_update AS DATE) <= g.date_update
    GROUP BY 1, 2
)
SELECT g.date_update, g.currency_from,
       CAST(ROUND(100 * CAST(g.amount_abs_sum AS DOUBLE) * r.rate_sum, 0) AS DECIMAL(17, 0)) AS amount_total,
       g.ops AS cnt_transactions,
       CAST(((2000 * g.ops + g.senders) // (2 * g.senders)) / 1000.0 AS DECIMAL(17, 3)) AS avg_transactions_per_account,
       g.done_senders AS cnt_account_make_transactions
FROM groups g JOIN rates r USING (date_update, currency_from)

-- The daily per-currency mart with the cumulative rate rule, stated join by join.
WITH valid AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update,
           CAST(currency_code AS BIGINT) AS currency_from,
           operation_id, account_number_from, status, amount
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0
), groups AS (
    SELECT date_update, currency_from,
           SUM(ABS(CAST(amount AS DECIMAL(38, 0)))) AS amount_abs_sum,
           COUNT(DISTINCT operation_id) AS ops,
           COUNT(DISTINCT account_number_from) AS senders,
           COUNT(DISTINCT CASE WHEN status = 'done' THEN account_number_from END) AS done_senders
    FROM valid
    GROUP BY date_update, currency_from
), rates AS (
    SELECT g.date_update, g.currency_from, SUM(f.currency_with_div) AS rate_sum
    FROM groups g
    JOIN fx_rates f
      ON f.currency_code = g.currency_from
     AND f.currency_code_with = 420
     AND CAST(f.date_update AS DATE) <= g.date_update
    GROUP BY g.date_update, g.currency_from
)
SELECT g.date_update,
       g.currency_from,
       CAST(ROUND(100 * CAST(g.amount_abs_sum AS DOUBLE) * r.rate_sum, 0) AS DECIMAL(17, 0)) AS amount_total,
       g.ops AS cnt_transactions,
       CAST(((2000 * g.ops + g.senders) // (2 * g.senders)) / 1000.0 AS DECIMAL(17, 3)) AS avg_transactions_per_account,
       g.done_senders AS cnt_account_make_transactions
FROM groups g
JOIN rates r ON r.date_update = g.date_update AND r.currency_from = g.currency_from

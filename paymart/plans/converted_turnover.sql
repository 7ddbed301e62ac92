-- Per day and currency: 100 x sum(abs(amount)) x sum of all rates into 420 dated up to that day.
WITH g AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
           SUM(ABS(CAST(amount AS DECIMAL(38, 0)))) AS a
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0
    GROUP BY 1, 2
)
SELECT g.date_update, g.currency_from,
       CAST(ROUND(100 * CAST(g.a AS DOUBLE) * SUM(f.currency_with_div), 0) AS DECIMAL(17, 0)) AS amount_total
FROM g JOIN fx_rates f
  ON f.currency_code = g.currency_from AND f.currency_code_with = 420
 AND CAST(f.date_update AS DATE) <= g.date_update
GROUP BY g.date_update, g.currency_from, g.a

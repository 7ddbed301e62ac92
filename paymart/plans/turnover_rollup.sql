-- Absolute turnover, operations and rows by (day, currency), currency, day and in total.
SELECT CASE GROUPING(date_update, currency_code)
            WHEN 0 THEN 'day_currency' WHEN 1 THEN 'day' WHEN 2 THEN 'currency' ELSE 'total' END AS level,
       date_update, currency_code,
       CAST(SUM(ABS(CAST(amount AS DECIMAL(38, 0)))) AS BIGINT) AS amount_abs_sum,
       COUNT(DISTINCT operation_id) AS operations, COUNT(*) AS row_count
FROM (SELECT CAST(transaction_dt AS DATE) AS date_update, currency_code, operation_id, amount
      FROM payments
      WHERE account_number_from > 0 AND account_number_to > 0 AND transaction_dt IS NOT NULL) v
GROUP BY CUBE (date_update, currency_code)

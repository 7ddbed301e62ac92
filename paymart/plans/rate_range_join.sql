-- Every valid payment paired with every rate of its currency into 420 dated up to its day.
SELECT p.operation_id, p.account_number_from, p.currency_code, p.status, p.amount, p.transaction_dt,
       CAST(p.transaction_dt AS DATE) AS date_update, r.date_update AS rate_date, r.currency_with_div
FROM payments p JOIN fx_rates r
  ON r.currency_code = p.currency_code AND r.currency_code_with = 420
 AND CAST(r.date_update AS DATE) <= CAST(p.transaction_dt AS DATE)
WHERE p.account_number_from > 0 AND p.account_number_to > 0

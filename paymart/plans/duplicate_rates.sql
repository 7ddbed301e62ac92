-- Pair-days held by more than one rate row.
SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS rate_day, COUNT(*) AS row_count,
       COUNT(DISTINCT currency_with_div) AS distinct_rates,
       MIN(currency_with_div) AS min_rate, MAX(currency_with_div) AS max_rate
FROM fx_rates GROUP BY 1, 2, 3 HAVING COUNT(*) > 1

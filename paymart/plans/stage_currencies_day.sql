-- Staging's rates of 2025-04-10 after the run: the good landing rate rows of that day.
SELECT currency_code, currency_code_with, date_update, currency_with_div,
       CAST(date_update AS DATE) AS part_date
FROM ({load_currencies_files}) g
WHERE CAST(date_update AS DATE) = DATE '2025-04-10'

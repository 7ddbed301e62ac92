-- Per operation and column, the latest usable value; ties go to the smallest one.
WITH clean AS (
    SELECT operation_id, transaction_dt,
           CASE WHEN account_number_from > 0 THEN account_number_from END AS account_number_from,
           CASE WHEN account_number_to > 0 THEN account_number_to END AS account_number_to,
           currency_code, amount, nullif(lower(trim(country, ' ')), '') AS country,
           nullif(lower(trim(status, ' ')), '') AS status,
           nullif(lower(trim(transaction_type, ' ')), '') AS transaction_type
    FROM payments WHERE operation_id IS NOT NULL
)
SELECT operation_id,
       FIRST(account_number_from ORDER BY transaction_dt DESC NULLS LAST, account_number_from)
           FILTER (WHERE account_number_from IS NOT NULL) AS account_number_from,
       FIRST(account_number_to ORDER BY transaction_dt DESC NULLS LAST, account_number_to)
           FILTER (WHERE account_number_to IS NOT NULL) AS account_number_to,
       FIRST(currency_code ORDER BY transaction_dt DESC NULLS LAST, currency_code)
           FILTER (WHERE currency_code IS NOT NULL) AS currency_code,
       FIRST(country ORDER BY transaction_dt DESC NULLS LAST, country)
           FILTER (WHERE country IS NOT NULL) AS country,
       FIRST(status ORDER BY transaction_dt DESC NULLS LAST, status)
           FILTER (WHERE status IS NOT NULL) AS status,
       FIRST(transaction_type ORDER BY transaction_dt DESC NULLS LAST, transaction_type)
           FILTER (WHERE transaction_type IS NOT NULL) AS transaction_type,
       FIRST(amount ORDER BY transaction_dt DESC NULLS LAST, amount)
           FILTER (WHERE amount IS NOT NULL) AS amount,
       MIN(transaction_dt) AS first_dt, MAX(transaction_dt) AS last_dt
FROM clean GROUP BY operation_id

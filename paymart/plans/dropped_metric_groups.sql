-- Groups of valid payments without any rate row into 420 dated up to their day.
WITH g AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, CAST(currency_code AS BIGINT) AS currency_from,
           COUNT(*) AS row_count, COUNT(DISTINCT operation_id) AS operations
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0
    GROUP BY 1, 2
)
SELECT * FROM g
WHERE NOT EXISTS (
    SELECT 1 FROM fx_rates f
    WHERE f.currency_code = g.currency_from AND f.currency_code_with = 420
      AND CAST(f.date_update AS DATE) <= g.date_update)

-- Per currency: senders holding at least 1% of its valid rows, with exact row counts.
WITH r AS (
    SELECT currency_code, account_number_from, COUNT(*) AS n_rows,
           SUM(COUNT(*)) OVER (PARTITION BY currency_code) AS n
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND currency_code IS NOT NULL
    GROUP BY 1, 2
)
SELECT currency_code, account_number_from, CAST(n_rows AS DOUBLE) AS est_rows
FROM r WHERE n_rows >= 0.01 * n

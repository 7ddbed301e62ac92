-- Per currency and day with valid rows: distinct operations over days d-6..d and on d.
WITH v AS (
    SELECT currency_code, CAST(transaction_dt AS DATE) AS day, operation_id
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0
      AND transaction_dt IS NOT NULL AND currency_code IS NOT NULL
), days AS (SELECT DISTINCT currency_code, day FROM v)
SELECT d.currency_code, d.day,
       (SELECT COUNT(DISTINCT operation_id) FROM v
         WHERE v.currency_code = d.currency_code AND v.day BETWEEN d.day - 6 AND d.day) AS operations_7d,
       (SELECT COUNT(DISTINCT operation_id) FROM v
         WHERE v.currency_code = d.currency_code AND v.day = d.day) AS operations_1d
FROM days d

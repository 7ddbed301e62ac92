-- Money in and out per account, currency and day, with the balance since the first day.
WITH moved AS (
    SELECT DISTINCT * FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND status = 'done'
      AND currency_code IS NOT NULL AND amount IS NOT NULL AND transaction_dt IS NOT NULL
), sides AS (
    SELECT account_number_to AS account_number, currency_code, CAST(transaction_dt AS DATE) AS day,
           amount AS received, 0 AS sent FROM moved
    UNION ALL
    SELECT account_number_from, currency_code, CAST(transaction_dt AS DATE), 0, amount FROM moved
), days AS (
    SELECT account_number, currency_code, day, CAST(SUM(received) AS BIGINT) AS received,
           CAST(SUM(sent) AS BIGINT) AS sent
    FROM sides GROUP BY 1, 2, 3
)
SELECT *, (SELECT CAST(SUM(b.received - b.sent) AS BIGINT) FROM days b
           WHERE b.account_number = d.account_number AND b.currency_code = d.currency_code
             AND b.day <= d.day) AS balance
FROM days d

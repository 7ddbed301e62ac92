-- Senders whose first valid payment falls on each day, and the running total.
WITH firsts AS (
    SELECT account_number_from, CAST(MIN(transaction_dt) AS DATE) AS day
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND transaction_dt IS NOT NULL
    GROUP BY 1
), per_day AS (SELECT day, COUNT(*) AS new_senders FROM firsts GROUP BY 1)
SELECT day, new_senders, CAST(SUM(new_senders) OVER (ORDER BY day) AS BIGINT) AS cumulative_senders
FROM per_day

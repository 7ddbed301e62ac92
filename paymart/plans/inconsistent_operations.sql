-- Operations whose rows disagree on sender, receiver, currency or amount (NULL is a value).
WITH c AS (
    SELECT operation_id, COUNT(*) AS row_count,
           COUNT(DISTINCT account_number_from) + MAX(CASE WHEN account_number_from IS NULL THEN 1 ELSE 0 END) AS senders,
           COUNT(DISTINCT account_number_to) + MAX(CASE WHEN account_number_to IS NULL THEN 1 ELSE 0 END) AS receivers,
           COUNT(DISTINCT currency_code) + MAX(CASE WHEN currency_code IS NULL THEN 1 ELSE 0 END) AS currencies,
           COUNT(DISTINCT amount) + MAX(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS amounts
    FROM payments WHERE operation_id IS NOT NULL GROUP BY 1
)
SELECT * FROM c WHERE senders > 1 OR receivers > 1 OR currencies > 1 OR amounts > 1

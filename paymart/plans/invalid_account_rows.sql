-- Rows dropped by the account rule, per day and first failing reason.
WITH r AS (
    SELECT CAST(transaction_dt AS DATE) AS date_update, operation_id,
           CASE WHEN account_number_from IS NULL THEN 'sender_missing'
                WHEN account_number_from <= 0 THEN 'sender_not_positive'
                WHEN account_number_to IS NULL THEN 'receiver_missing'
                WHEN account_number_to <= 0 THEN 'receiver_not_positive' END AS reason
    FROM payments
)
SELECT date_update, reason, COUNT(*) AS row_count, COUNT(DISTINCT operation_id) AS operations
FROM r WHERE reason IS NOT NULL GROUP BY 1, 2

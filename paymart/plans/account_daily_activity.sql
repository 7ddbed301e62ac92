-- Per positive account and day: operations and rows sent and received.
WITH sides AS (
    SELECT account_number_from AS account_number, CAST(transaction_dt AS DATE) AS day, operation_id, TRUE AS sent
    FROM payments WHERE account_number_from > 0 AND transaction_dt IS NOT NULL
    UNION ALL
    SELECT account_number_to, CAST(transaction_dt AS DATE), operation_id, FALSE
    FROM payments WHERE account_number_to > 0 AND transaction_dt IS NOT NULL
)
SELECT account_number, day,
       COUNT(DISTINCT CASE WHEN sent THEN operation_id END) AS ops_sent,
       COUNT(DISTINCT CASE WHEN NOT sent THEN operation_id END) AS ops_received,
       COUNT(*) FILTER (WHERE sent) AS rows_sent,
       COUNT(*) FILTER (WHERE NOT sent) AS rows_received
FROM sides GROUP BY 1, 2

-- Per day and country exactly as stored: rows, distinct operations and senders.
SELECT CAST(transaction_dt AS DATE) AS day, country, COUNT(*) AS row_count,
       COUNT(DISTINCT operation_id) AS operations, COUNT(DISTINCT account_number_from) AS senders
FROM payments GROUP BY 1, 2

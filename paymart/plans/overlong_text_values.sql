-- Distinct text values longer than their declared column length.
WITH cells AS (
    SELECT 'operation_id' AS column_name, operation_id AS value FROM payments WHERE length(operation_id) > 100
    UNION ALL SELECT 'country', country FROM payments WHERE length(country) > 100
    UNION ALL SELECT 'status', status FROM payments WHERE length(status) > 10
    UNION ALL SELECT 'transaction_type', transaction_type FROM payments WHERE length(transaction_type) > 100
)
SELECT column_name, value, CAST(length(value) AS INTEGER) AS length, COUNT(*) AS row_count
FROM cells GROUP BY 1, 2

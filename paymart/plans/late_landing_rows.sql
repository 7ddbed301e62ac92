-- Good transaction rows delivered in a file dated after their own day.
WITH good AS (
    SELECT file_name, CAST(transaction_dt AS DATE) AS transaction_day FROM ({load_transactions_files}) g
), dated AS (
    SELECT TRY_CAST(try_strptime(nullif(regexp_extract(file_name, '(^|[^0-9])([0-9]{8})([^0-9]|$)', 2), ''),
                             '%Y%m%d') AS DATE) AS delivery_day,
           transaction_day
    FROM good
)
SELECT delivery_day, transaction_day, COUNT(*) AS late_rows,
       CAST(delivery_day - transaction_day AS INTEGER) AS days_late
FROM dated
WHERE delivery_day IS NOT NULL AND transaction_day IS NOT NULL AND transaction_day < delivery_day
GROUP BY 1, 2

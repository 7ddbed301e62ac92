-- Core row counts per table and day after importing 2025-03-01 to 2025-05-31.
WITH days AS (
    SELECT CAST(d AS DATE) AS part_date
    FROM generate_series(DATE '2025-03-01', DATE '2025-05-31', INTERVAL 1 DAY) AS g(d)
), tx AS (
    SELECT CAST(transaction_dt AS DATE) AS part_date, COUNT(*) AS n
    FROM ({load_transactions_files}) t GROUP BY 1
), cur AS (
    SELECT CAST(date_update AS DATE) AS part_date, COUNT(*) AS n
    FROM ({load_currencies_files}) c GROUP BY 1
)
SELECT 'transactions' AS table_name, d.part_date, coalesce(tx.n, 0) AS row_count
FROM days d LEFT JOIN tx USING (part_date)
UNION ALL
SELECT 'currencies', d.part_date, coalesce(cur.n, 0)
FROM days d LEFT JOIN cur USING (part_date)

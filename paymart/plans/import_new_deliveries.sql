-- Rows of files without a load time, by target and day, beside all rows of that day.
WITH fresh AS (
    SELECT DISTINCT file_name FROM landing_files
    WHERE file_name NOT IN (SELECT file_name FROM file_deliveries WHERE loaded_at IS NOT NULL)
), tx AS (
    SELECT CAST(transaction_dt AS DATE) AS part_date, COUNT(DISTINCT file_name) AS new_files,
           COUNT(*) AS new_rows
    FROM ({load_transactions_files}) t SEMI JOIN fresh USING (file_name)
    WHERE transaction_dt IS NOT NULL GROUP BY 1
), cur AS (
    SELECT CAST(date_update AS DATE) AS part_date, COUNT(DISTINCT file_name) AS new_files,
           COUNT(*) AS new_rows
    FROM ({load_currencies_files}) c SEMI JOIN fresh USING (file_name)
    WHERE date_update IS NOT NULL GROUP BY 1
)
SELECT 'transactions' AS table_name, part_date, new_files, new_rows, new_rows + (
    SELECT COUNT(*) FROM payments p WHERE CAST(p.transaction_dt AS DATE) = part_date) AS day_rows
FROM tx
UNION ALL
SELECT 'currencies', part_date, new_files, new_rows, new_rows + (
    SELECT COUNT(*) FROM fx_rates f WHERE CAST(f.date_update AS DATE) = part_date)
FROM cur

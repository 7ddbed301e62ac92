-- The mart over the good rows of landing files, one file of each set of equal ones.
WITH routed AS (
    SELECT file_name, line_no, line, contains(file_name, 'transactions') AS is_tx
    FROM landing_files
    WHERE contains(file_name, 'transactions') OR contains(file_name, 'currencies')
), content AS (
    SELECT file_name, is_tx,
           string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
    FROM routed GROUP BY 1, 2
), kept AS (
    SELECT MIN(file_name) AS file_name FROM content GROUP BY is_tx, body
), payments AS (
    SELECT t.* FROM ({load_transactions_files}) t SEMI JOIN kept USING (file_name)
    WHERE transaction_dt IS NOT NULL
), fx_rates AS (
    SELECT c.* FROM ({load_currencies_files}) c SEMI JOIN kept USING (file_name)
    WHERE date_update IS NOT NULL
)
SELECT * FROM ({global_metrics_refresh}) m

-- Considered lines of routed files that their typed load rejects.
WITH considered AS (
    SELECT file_name, line_no, line,
           CASE WHEN contains(file_name, 'transactions') THEN 'transactions'
                WHEN contains(file_name, 'currencies') THEN 'currencies' END AS target_table
    FROM landing_files
    WHERE line_no <> 1 AND line NOT IN ('', chr(13))
)
SELECT c.file_name, c.line_no, c.target_table, c.line
FROM considered c
WHERE c.target_table = 'transactions'
  AND NOT EXISTS (SELECT 1 FROM ({load_transactions_files}) g
                  WHERE g.file_name = c.file_name AND g.line_no = c.line_no)
UNION ALL
SELECT c.file_name, c.line_no, c.target_table, c.line
FROM considered c
WHERE c.target_table = 'currencies'
  AND NOT EXISTS (SELECT 1 FROM ({load_currencies_files}) g
                  WHERE g.file_name = c.file_name AND g.line_no = c.line_no)

-- Per routed landing file: lines, good, bad and blank lines, and the days its good rows cover.
WITH files AS (
    SELECT file_name,
           CASE WHEN contains(file_name, 'transactions') THEN 'transactions' ELSE 'currencies' END AS target_table,
           COUNT(*) AS line_count,
           COUNT(*) FILTER (WHERE line_no <> 1 AND line IN ('', chr(13))) AS blank_lines
    FROM landing_files
    WHERE contains(file_name, 'transactions') OR contains(file_name, 'currencies')
    GROUP BY 1, 2
), good AS (
    SELECT file_name, COUNT(*) AS good_rows, MIN(CAST(transaction_dt AS DATE)) AS min_day,
           MAX(CAST(transaction_dt AS DATE)) AS max_day
    FROM ({load_transactions_files}) t GROUP BY 1
    UNION ALL
    SELECT file_name, COUNT(*), MIN(CAST(date_update AS DATE)), MAX(CAST(date_update AS DATE))
    FROM ({load_currencies_files}) c GROUP BY 1
)
SELECT f.file_name, f.target_table, f.line_count, coalesce(g.good_rows, 0) AS good_rows,
       f.line_count - 1 - coalesce(g.good_rows, 0) - f.blank_lines AS bad_rows,
       f.blank_lines, g.min_day, g.max_day
FROM files f LEFT JOIN good g USING (file_name)

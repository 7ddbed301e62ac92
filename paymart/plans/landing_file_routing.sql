-- Every landing file with the table its name routes it to, and its line count.
SELECT file_name,
       CASE WHEN contains(file_name, 'transactions') THEN 'transactions'
            WHEN contains(file_name, 'currencies') THEN 'currencies' END AS target_table,
       COUNT(*) AS line_count
FROM landing_files GROUP BY file_name

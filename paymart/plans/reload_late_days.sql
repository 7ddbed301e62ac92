-- Days with transaction rows delivered after the start of their last successful staging.
WITH staged AS (
    SELECT logical_date AS part_date, arg_max(started_at, run_id) AS last_import
    FROM import_runs
    WHERE target_table = 'transactions' AND step = 'stage' AND state = 'success'
    GROUP BY 1
), rows AS (
    SELECT CAST(t.transaction_dt AS DATE) AS part_date, d.delivered_at, s.last_import,
           s.last_import IS NULL OR d.delivered_at > s.last_import AS missed
    FROM ({load_transactions_files}) t JOIN file_deliveries d USING (file_name)
    LEFT JOIN staged s ON s.part_date = CAST(t.transaction_dt AS DATE)
    WHERE t.transaction_dt IS NOT NULL
)
SELECT part_date, MAX(last_import) AS last_import, COUNT(*) FILTER (WHERE missed) AS missed_rows,
       COUNT(*) FILTER (WHERE NOT missed) AS imported_rows,
       MAX(delivered_at) FILTER (WHERE missed) AS last_delivery
FROM rows GROUP BY 1 HAVING missed_rows > 0

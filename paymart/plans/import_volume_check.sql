-- Successful imports that staged nothing or promoted another number of rows.
WITH last AS (
    SELECT logical_date, target_table, step, MAX(run_id) AS run_id
    FROM import_runs WHERE state = 'success' GROUP BY 1, 2, 3
), volumes AS (
    SELECT s.logical_date, s.target_table, sc.row_count AS staged_rows,
           pc.row_count AS promoted_rows
    FROM last s LEFT JOIN import_run_counts sc USING (run_id)
    LEFT JOIN last p ON p.logical_date = s.logical_date AND p.target_table = s.target_table
         AND p.step = 'promote'
    LEFT JOIN import_run_counts pc ON pc.run_id = p.run_id
    WHERE s.step = 'stage' AND s.target_table IN ('transactions', 'currencies')
)
SELECT logical_date, target_table,
       CASE WHEN staged_rows = 0 THEN 'empty' ELSE 'mismatch' END AS finding,
       staged_rows, promoted_rows,
       (SELECT CAST(MEDIAN(b.staged_rows) AS DOUBLE) FROM volumes b
        WHERE b.target_table = v.target_table AND b.staged_rows > 0
          AND b.logical_date BETWEEN v.logical_date - 7 AND v.logical_date - 1) AS usual_rows
FROM volumes v
WHERE staged_rows = 0 OR staged_rows <> promoted_rows

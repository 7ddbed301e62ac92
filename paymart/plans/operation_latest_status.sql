-- Per operation: status at its latest time (smallest non-NULL on ties), first and latest times, rows.
WITH agg AS (
    SELECT operation_id, MIN(transaction_dt) AS first_dt, MAX(transaction_dt) AS latest_dt, COUNT(*) AS row_count
    FROM payments WHERE operation_id IS NOT NULL GROUP BY 1
)
SELECT a.operation_id,
       (SELECT MIN(p.status) FROM payments p
         WHERE p.operation_id = a.operation_id AND p.transaction_dt = a.latest_dt) AS status,
       a.first_dt, a.latest_dt, a.row_count
FROM agg a WHERE a.latest_dt IS NOT NULL

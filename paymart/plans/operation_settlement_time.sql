-- Per completed operation: seconds from its first event to its first 'done' event.
WITH agg AS (
    SELECT operation_id, MIN(transaction_dt) AS first_dt,
           MIN(CASE WHEN status = 'done' THEN transaction_dt END) AS done_dt
    FROM payments WHERE operation_id IS NOT NULL GROUP BY 1
)
SELECT operation_id, first_dt, done_dt,
       CAST(epoch_us(done_dt) - epoch_us(first_dt) AS DOUBLE) / 1e6 AS seconds
FROM agg WHERE done_dt IS NOT NULL

-- Operations without a final status, quiet for over 24 hours when the newest payment came.
WITH operations AS (
    SELECT operation_id, min(transaction_dt) AS first_dt, max(transaction_dt) AS last_dt,
           count(*) FILTER (status NOT IN ('queued', 'in_progress')) AS final_rows,
           count(*) FILTER (status = 'in_progress') AS started, count(*) FILTER (status = 'queued') AS queued
    FROM payments WHERE operation_id IS NOT NULL GROUP BY operation_id
)
SELECT operation_id,
       CASE WHEN started > 0 THEN 'in_progress' WHEN queued > 0 THEN 'queued' END AS reached,
       first_dt, last_dt
FROM operations
WHERE final_rows = 0 AND last_dt + INTERVAL 24 HOUR < (SELECT max(last_dt) FROM operations)

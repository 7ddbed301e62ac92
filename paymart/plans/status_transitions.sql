-- Moves between consecutive status rows of an operation (repeated rows once; NULL first on ties).
WITH d AS (
    SELECT DISTINCT * FROM payments WHERE operation_id IS NOT NULL AND transaction_dt IS NOT NULL
), s AS (
    SELECT operation_id, status AS to_status,
           lag(status) OVER w AS from_status, row_number() OVER w AS n
    FROM d
    WINDOW w AS (PARTITION BY operation_id ORDER BY transaction_dt, status ASC NULLS FIRST)
)
SELECT from_status, to_status, COUNT(*) AS transitions, COUNT(DISTINCT operation_id) AS operations
FROM s WHERE n > 1 GROUP BY 1, 2

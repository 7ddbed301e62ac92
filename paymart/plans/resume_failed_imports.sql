-- Dates and steps whose latest attempt did not succeed or that never ran.
WITH bounds AS (
    SELECT min(logical_date) AS lo, max(logical_date) AS hi FROM import_runs
), calendar AS (
    SELECT CAST(d AS DATE) AS logical_date
    FROM bounds, generate_series(lo, hi, INTERVAL 1 DAY) AS g(d)
), steps(target_table, step) AS (
    VALUES ('currencies', 'stage'), ('currencies', 'promote'), ('transactions', 'stage'),
           ('transactions', 'promote'), ('global_metrics', 'refresh')
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY logical_date, target_table, step
                                 ORDER BY attempt DESC, run_id DESC) AS rn,
           count(*) OVER (PARTITION BY logical_date, target_table, step) AS attempts
    FROM import_runs
)
SELECT c.logical_date, s.target_table, s.step, r.state AS last_state,
       coalesce(r.attempts, 0) AS attempts
FROM calendar c CROSS JOIN steps s
LEFT JOIN ranked r
  ON r.logical_date = c.logical_date AND r.target_table = s.target_table
 AND r.step = s.step AND r.rn = 1
WHERE r.state IS NULL OR r.state <> 'success'

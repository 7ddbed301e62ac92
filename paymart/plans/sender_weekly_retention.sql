-- Senders of each first week that pay again in later weeks.
WITH weeks AS (
    SELECT DISTINCT account_number_from AS sender,
           CAST(date_trunc('week', transaction_dt) AS DATE) AS week
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND transaction_dt IS NOT NULL
), cohorts AS (
    SELECT sender, MIN(week) AS cohort_week FROM weeks GROUP BY 1
), sizes AS (
    SELECT cohort_week, COUNT(*) AS cohort_size FROM cohorts GROUP BY 1
)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later,
       COUNT(*) AS active_senders, MAX(cohort_size) AS cohort_size,
       COUNT(*) / CAST(MAX(cohort_size) AS DOUBLE) AS retention
FROM weeks JOIN cohorts USING (sender) JOIN sizes USING (cohort_week)
GROUP BY 1, 2

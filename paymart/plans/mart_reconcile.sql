-- Keys added, removed or changed between a fresh mart and the stored one (NULL keys equal).
WITH fresh AS (SELECT * FROM ({global_metrics_refresh}) g),
stored AS (
    SELECT s.date_update, s.currency_from,
           bool_or(f.currency_from IS NOT NULL) AS in_fresh,
           bool_or(f.currency_from IS NOT NULL AND NOT (
                (s.amount_total IS NULL AND f.amount_total IS NULL)
             OR coalesce(abs(CAST(s.amount_total AS DOUBLE) - CAST(f.amount_total AS DOUBLE))
                         <= greatest(abs(CAST(s.amount_total AS DOUBLE)), abs(CAST(f.amount_total AS DOUBLE))) * 1e-12, FALSE))
             OR s.cnt_transactions IS DISTINCT FROM f.cnt_transactions
             OR s.avg_transactions_per_account IS DISTINCT FROM f.avg_transactions_per_account
             OR s.cnt_account_make_transactions IS DISTINCT FROM f.cnt_account_make_transactions) AS differs,
           COUNT(*) AS stored_rows
    FROM mart_snapshot s LEFT JOIN fresh f
      ON s.date_update IS NOT DISTINCT FROM f.date_update AND s.currency_from IS NOT DISTINCT FROM f.currency_from
    GROUP BY 1, 2
)
SELECT date_update, currency_from, CASE WHEN in_fresh THEN 'changed' ELSE 'removed' END AS change, stored_rows
FROM stored WHERE NOT in_fresh OR differs
UNION ALL
SELECT f.date_update, f.currency_from, 'added', 0
FROM fresh f
WHERE NOT EXISTS (SELECT 1 FROM mart_snapshot s
                  WHERE s.date_update IS NOT DISTINCT FROM f.date_update
                    AND s.currency_from IS NOT DISTINCT FROM f.currency_from)

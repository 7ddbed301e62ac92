-- Stored mart rows before the cutoff 2025-04-01, and fresh ones from then on.
SELECT date_update, currency_from, amount_total, cnt_transactions, avg_transactions_per_account,
       cnt_account_make_transactions
FROM mart_snapshot WHERE date_update < DATE '2025-04-01'
UNION ALL
SELECT * FROM ({global_metrics_refresh}) m WHERE date_update >= DATE '2025-04-01'

-- The stored mart after replacing day 2025-04-10 with a fresh computation of that day.
SELECT * FROM mart_snapshot WHERE date_update IS NULL OR date_update <> DATE '2025-04-10'
UNION ALL
SELECT * FROM ({global_metrics_refresh}) g WHERE date_update = DATE '2025-04-10'

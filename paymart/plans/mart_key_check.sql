-- Stored mart keys that have a NULL part or more than one row.
SELECT date_update, currency_from, COUNT(*) AS row_count
FROM mart_snapshot
GROUP BY date_update, currency_from
HAVING COUNT(*) > 1 OR date_update IS NULL OR currency_from IS NULL

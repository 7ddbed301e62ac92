-- The mart's turnover with the stored rates and with delivered rates in place of their days.
WITH delivered AS (
    SELECT currency_code, currency_code_with, date_update, currency_with_div
    FROM ({load_currencies_files}) WHERE date_update IS NOT NULL
), restated AS (
    SELECT currency_code, currency_code_with, date_update, currency_with_div FROM fx_rates
    WHERE date_update IS NULL
       OR CAST(date_update AS DATE) NOT IN (SELECT CAST(date_update AS DATE) FROM delivered)
    UNION ALL SELECT * FROM delivered
), old AS (SELECT * FROM ({global_metrics_refresh})),
new AS (
    SELECT * FROM (WITH fx_rates AS (SELECT * FROM restated)
                   SELECT * FROM ({global_metrics_refresh}))
)
SELECT date_update, currency_from, old.amount_total AS old_total, new.amount_total AS new_total
FROM old FULL JOIN new USING (date_update, currency_from)

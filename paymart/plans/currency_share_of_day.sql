-- Each currency's share of its day's converted mart turnover.
WITH m AS (SELECT date_update, currency_from, amount_total
           FROM ({global_metrics_refresh}) g WHERE amount_total IS NOT NULL)
SELECT date_update, currency_from, amount_total,
       CASE WHEN SUM(amount_total) OVER (PARTITION BY date_update) <> 0
            THEN CAST(amount_total AS DOUBLE) / CAST(SUM(amount_total) OVER (PARTITION BY date_update) AS DOUBLE)
       END AS share
FROM m

-- Per pair and day from its first non-NULL rate to the table's last day: the latest rate so far.
WITH rated AS (
    SELECT currency_code, currency_code_with, date_update, currency_with_div
    FROM fx_rates
    WHERE currency_code IS NOT NULL AND currency_code_with IS NOT NULL
      AND date_update IS NOT NULL AND currency_with_div IS NOT NULL
), firsts AS (
    SELECT currency_code, currency_code_with, MIN(CAST(date_update AS DATE)) AS first_day
    FROM rated GROUP BY 1, 2
), last_day AS (SELECT MAX(CAST(date_update AS DATE)) AS e FROM fx_rates),
days AS (
    SELECT f.currency_code, f.currency_code_with, CAST(g.d AS DATE) AS day
    FROM firsts f, last_day l, generate_series(f.first_day, l.e, INTERVAL 1 DAY) AS g(d)
), ranked AS (
    SELECT d.currency_code, d.currency_code_with, d.day, r.currency_with_div AS rate, r.date_update AS rate_date,
           row_number() OVER (PARTITION BY d.currency_code, d.currency_code_with, d.day
                              ORDER BY r.date_update DESC, r.currency_with_div DESC) AS rn
    FROM days d JOIN rated r
      ON r.currency_code = d.currency_code AND r.currency_code_with = d.currency_code_with
     AND CAST(r.date_update AS DATE) <= d.day
)
SELECT currency_code, currency_code_with, day, rate, rate_date FROM ranked WHERE rn = 1

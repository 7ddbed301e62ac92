-- Days of the table's span on which a currency with rates into 420 has no non-NULL rate into it.
WITH span AS (
    SELECT MIN(CAST(date_update AS DATE)) AS lo, MAX(CAST(date_update AS DATE)) AS hi FROM fx_rates
), cur AS (
    SELECT DISTINCT currency_code FROM fx_rates
    WHERE currency_code_with = 420 AND currency_code IS NOT NULL
), covered AS (
    SELECT DISTINCT currency_code, CAST(date_update AS DATE) AS day FROM fx_rates
    WHERE currency_code_with = 420 AND currency_with_div IS NOT NULL AND date_update IS NOT NULL
), days AS (
    SELECT c.currency_code, CAST(g.d AS DATE) AS day
    FROM cur c, span s, generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d)
)
SELECT d.currency_code, d.day AS gap_day,
       (SELECT MAX(v.day) FROM covered v WHERE v.currency_code = d.currency_code AND v.day < d.day) AS covered_by
FROM days d
WHERE NOT EXISTS (SELECT 1 FROM covered v WHERE v.currency_code = d.currency_code AND v.day = d.day)

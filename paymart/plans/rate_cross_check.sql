-- Direct cross rates against the product of their legs through 420, per pair and day.
WITH best AS (
    SELECT currency_code, currency_code_with, CAST(date_update AS DATE) AS day,
           MAX(currency_with_div) AS rate
    FROM fx_rates
    WHERE currency_with_div IS NOT NULL AND date_update IS NOT NULL
      AND currency_code IS NOT NULL AND currency_code_with IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT d.currency_code, d.currency_code_with, d.day, d.rate AS direct,
       i.rate * o.rate AS via_target, d.rate / (i.rate * o.rate) AS ratio
FROM best d
JOIN best i ON i.currency_code = d.currency_code AND i.currency_code_with = 420 AND i.day = d.day
JOIN best o ON o.currency_code = 420 AND o.currency_code_with = d.currency_code_with AND o.day = d.day
WHERE d.currency_code <> 420 AND d.currency_code_with <> 420 AND d.currency_code <> d.currency_code_with

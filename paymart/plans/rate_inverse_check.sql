-- Per currency and day with both directions rated: largest rate into 420 times largest rate back.
WITH fwd AS (
    SELECT currency_code, CAST(date_update AS DATE) AS day, MAX(currency_with_div) AS forward
    FROM fx_rates
    WHERE currency_code_with = 420 AND currency_code <> 420 AND currency_with_div IS NOT NULL
      AND date_update IS NOT NULL
    GROUP BY 1, 2
), back AS (
    SELECT currency_code_with AS currency_code, CAST(date_update AS DATE) AS day, MAX(currency_with_div) AS backward
    FROM fx_rates
    WHERE currency_code = 420 AND currency_code_with <> 420 AND currency_with_div IS NOT NULL
      AND date_update IS NOT NULL
    GROUP BY 1, 2
)
SELECT f.currency_code, f.day, f.forward, b.backward, f.forward * b.backward AS product
FROM fwd f JOIN back b USING (currency_code, day)

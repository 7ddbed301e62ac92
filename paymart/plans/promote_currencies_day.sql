-- Core's rates of 2025-04-10 after promotion: the stored rate rows of that day.
SELECT *, CAST(date_update AS DATE) AS part_date FROM fx_rates
WHERE CAST(date_update AS DATE) = DATE '2025-04-10'

-- Payments per day and landing lines per file that hold one of two account numbers.
WITH fields AS (
    SELECT file_name, string_split(line, ',') AS f FROM landing_files
    WHERE contains(file_name, 'transactions') OR NOT contains(file_name, 'currencies')
)
SELECT 'core' AS store, CAST(CAST(transaction_dt AS DATE) AS VARCHAR) AS place, count(*) AS changed_rows
FROM payments
WHERE account_number_from IN (900000001, 900000002) OR account_number_to IN (900000001, 900000002)
GROUP BY ALL
UNION ALL
SELECT 'landing', file_name, count(*)
FROM fields
WHERE ltrim(trim(rtrim(f[2], chr(13))), '0') IN ('900000001', '900000002')
   OR ltrim(trim(rtrim(f[3], chr(13))), '0') IN ('900000001', '900000002')
GROUP BY file_name

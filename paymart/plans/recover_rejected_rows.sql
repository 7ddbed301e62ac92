-- Payments among rejected and first lines, with quoted fields and two more time formats.
WITH lost AS (
    SELECT file_name, line_no, line FROM ({landing_bad_rows}) WHERE target_table = 'transactions'
    UNION ALL
    SELECT file_name, line_no, line FROM landing_files
    WHERE line_no = 1 AND contains(file_name, 'transactions')
), cleaned AS (
    SELECT file_name, line_no,
           ',' || CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS clean
    FROM lost
), fields AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(clean, ',("[^"]*"|[^",][^,]*|)', 1),
                          lambda x: nullif(CASE WHEN x[1] = '"' THEN x[2:-2] ELSE x END, '')) AS f
    FROM cleaned
    WHERE regexp_full_match(clean, '(,("[^"]*"|[^",][^,]*|)){9}', 's')
), timed AS (
    SELECT file_name, line_no, f, f[9] AS given,
           CASE WHEN regexp_full_match(f[9], '[0-9]{2}\.[0-9]{2}\.[0-9]{4} [0-9]{2}:[0-9]{2}')
                THEN f[9][7:10] || '-' || f[9][4:5] || '-' || f[9][1:2] || f[9][11:16] || ':00'
                WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z')
                THEN f[9][1:10] || ' ' || f[9][12:19]
                WHEN regexp_full_match(f[9], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN f[9][1:23] END AS ts
    FROM fields
)
SELECT file_name, line_no, left(f[1], 100) AS operation_id,
       TRY_CAST(f[2] AS BIGINT) AS account_number_from, TRY_CAST(f[3] AS BIGINT) AS account_number_to,
       TRY_CAST(f[4] AS DECIMAL(3, 0)) AS currency_code, left(f[5], 100) AS country,
       left(f[6], 10) AS status, left(f[7], 100) AS transaction_type,
       TRY_CAST(f[8] AS BIGINT) AS amount, TRY_CAST(ts AS TIMESTAMP) AS transaction_dt
FROM timed
WHERE (f[2] IS NULL OR (regexp_full_match(f[2], '-?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL))
  AND (f[3] IS NULL OR (regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL))
  AND (f[4] IS NULL OR regexp_full_match(f[4], '-?[0-9]{1,3}'))
  AND (f[8] IS NULL OR (regexp_full_match(f[8], '-?[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL))
  AND (given IS NULL OR TRY_CAST(ts AS TIMESTAMP) IS NOT NULL)

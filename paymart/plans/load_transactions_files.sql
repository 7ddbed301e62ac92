-- Good transaction lines of routed landing files, typed by position.
WITH lines AS (
    SELECT file_name, line_no, line,
           CASE WHEN suffix(line, chr(13)) THEN line[1:-2] ELSE line END AS clean
    FROM landing_files
    WHERE contains(file_name, 'transactions') AND line_no <> 1
), fields AS (
    SELECT file_name, line_no, string_split(clean, ',') AS f
    FROM lines
    WHERE clean <> ''
), typed AS (
    SELECT file_name, line_no, len(f) AS n,
           nullif(f[1], '') AS op, nullif(f[2], '') AS s, nullif(f[3], '') AS r,
           nullif(f[4], '') AS c, nullif(f[5], '') AS country, nullif(f[6], '') AS status,
           nullif(f[7], '') AS ttype, nullif(f[8], '') AS amt, nullif(f[9], '') AS ts
    FROM fields
)
SELECT file_name, line_no,
       left(op, 100) AS operation_id,
       TRY_CAST(s AS BIGINT) AS account_number_from,
       TRY_CAST(r AS BIGINT) AS account_number_to,
       TRY_CAST(c AS DECIMAL(3, 0)) AS currency_code,
       left(country, 100) AS country,
       left(status, 10) AS status,
       left(ttype, 100) AS transaction_type,
       TRY_CAST(amt AS BIGINT) AS amount,
       TRY_CAST(regexp_replace(ts, '^(.{19}\.[0-9]{3})[0-9]+$', '\1') AS TIMESTAMP) AS transaction_dt
FROM typed
WHERE n = 9
  AND (s IS NULL OR (regexp_full_match(s, '-?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL))
  AND (r IS NULL OR (regexp_full_match(r, '-?[0-9]+') AND TRY_CAST(r AS BIGINT) IS NOT NULL))
  AND (amt IS NULL OR (regexp_full_match(amt, '-?[0-9]+') AND TRY_CAST(amt AS BIGINT) IS NOT NULL))
  AND (c IS NULL OR regexp_full_match(c, '-?[0-9]{1,3}'))
  AND (ts IS NULL OR (regexp_full_match(ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                      AND TRY_CAST(ts AS TIMESTAMP) IS NOT NULL))

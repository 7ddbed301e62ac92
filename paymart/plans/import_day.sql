-- Row counts of day 2025-04-10 in both layers after staging and promotion.
WITH tx AS (SELECT COUNT(*) AS n FROM ({stage_transactions_day}) t),
     cur AS (SELECT COUNT(*) AS n FROM ({stage_currencies_day}) c)
SELECT layer, table_name, DATE '2025-04-10' AS part_date, n AS row_count
FROM (SELECT 'staging' AS layer, 'transactions' AS table_name, n FROM tx
      UNION ALL SELECT 'core', 'transactions', n FROM tx
      UNION ALL SELECT 'staging', 'currencies', n FROM cur
      UNION ALL SELECT 'core', 'currencies', n FROM cur) x

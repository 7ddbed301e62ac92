-- The mart after every publish, found by looking up which publish wrote each day last.
WITH keys AS (
    SELECT DISTINCT date_update, currency_from FROM mart_published_rows
), last AS (
    SELECT p.publish_id, p.published_at, k.date_update, k.currency_from,
           (SELECT MAX(q.publish_id) FROM mart_publishes q WHERE q.publish_id <= p.publish_id
              AND (q.replaced_day IS NULL OR q.replaced_day = k.date_update)) AS source,
           (SELECT MAX(q.publish_id) FROM mart_publishes q WHERE q.publish_id < p.publish_id
              AND (q.replaced_day IS NULL OR q.replaced_day = k.date_update)) AS source_before
    FROM mart_publishes p CROSS JOIN keys k
), both_rows AS (
    SELECT l.publish_id, l.published_at, l.date_update, l.currency_from, n.publish_id AS is_now,
           b.publish_id AS was_before,
           ROW(n.amount_total, n.cnt_transactions, n.avg_transactions_per_account,
               n.cnt_account_make_transactions) AS now_values,
           ROW(b.amount_total, b.cnt_transactions, b.avg_transactions_per_account,
               b.cnt_account_make_transactions) AS old_values,
           n.amount_total, n.cnt_transactions, n.avg_transactions_per_account,
           n.cnt_account_make_transactions
    FROM last l
    LEFT JOIN mart_published_rows n ON n.publish_id = l.source
         AND n.date_update = l.date_update AND n.currency_from = l.currency_from
    LEFT JOIN mart_published_rows b ON b.publish_id = l.source_before
         AND b.date_update = l.date_update AND b.currency_from = l.currency_from
)
SELECT publish_id, published_at, date_update, currency_from, amount_total, cnt_transactions,
       avg_transactions_per_account, cnt_account_make_transactions,
       CASE WHEN is_now IS NULL THEN 'removed' WHEN was_before IS NULL THEN 'added'
            WHEN now_values IS DISTINCT FROM old_values THEN 'changed' ELSE 'same' END AS change
FROM both_rows WHERE is_now IS NOT NULL OR was_before IS NOT NULL

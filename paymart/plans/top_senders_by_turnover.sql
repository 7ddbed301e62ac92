-- Per currency: senders ranked by completed absolute turnover, rank <= 10 with ties.
WITH t AS (
    SELECT currency_code, account_number_from,
           CAST(SUM(ABS(CAST(amount AS DECIMAL(38, 0)))) AS BIGINT) AS turnover
    FROM payments
    WHERE account_number_from > 0 AND account_number_to > 0 AND status = 'done'
      AND currency_code IS NOT NULL AND amount IS NOT NULL
    GROUP BY 1, 2
), r AS (
    SELECT *, CAST(rank() OVER (PARTITION BY currency_code ORDER BY turnover DESC) AS INTEGER) AS rank
    FROM t
)
SELECT * FROM r WHERE rank <= 10

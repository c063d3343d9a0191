-- Weeks anchored on 2015-12-14.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
rows AS (
    SELECT p.shop_id, p.member_id, p.sales_settlement_amount,
           CAST(DATE '2015-12-14' + 7 * CAST(floor(datediff('day', DATE '2015-12-14',
                CAST(p.transaction_datetime AS DATE)) / 7) AS INTEGER) AS DATE) AS week_start
    FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
)
SELECT shop_id, week_start, CAST(count(DISTINCT member_id) AS BIGINT) AS buyers,
       CAST(sum(sales_settlement_amount) AS DECIMAL(28, 2)) AS amount,
       CAST(count(*) AS BIGINT) AS transactions
FROM rows
GROUP BY shop_id, week_start

WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
rows AS (
    SELECT DISTINCT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.invoice_original_amount > 0
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
)
SELECT shop_id, CAST(count(DISTINCT member_id) AS BIGINT) AS buyers,
       CAST(sum(sales_settlement_amount) AS DECIMAL(28, 2)) AS amount,
       CAST(count(*) AS BIGINT) AS transactions
FROM rows
GROUP BY shop_id

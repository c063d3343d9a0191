WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
groups AS (
    SELECT shop_id, sales_settlement_amount, count(*) AS copies
    FROM purchase p
    WHERE p.invoice_original_amount > 0
      AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-14'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
    GROUP BY sales_id, shop_id, member_id, transaction_datetime, invoice_original_amount,
             sales_settlement_amount, invoice_no, created_datetime
    HAVING count(*) >= 2
)
SELECT shop_id, CAST(sum(copies - 1) AS BIGINT) AS extra_rows,
       CAST(coalesce(sum(sales_settlement_amount * (copies - 1)), 0) AS DECIMAL(28, 2)) AS extra_amount
FROM groups
GROUP BY shop_id

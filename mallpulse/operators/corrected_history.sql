-- Distinct counted sales before 2015-12-14 united with the correction sales.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0)
SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
       p.sales_settlement_amount, p.invoice_no, p.created_datetime
FROM purchase p
WHERE p.invoice_original_amount > 0 AND p.transaction_datetime < TIMESTAMP '2015-12-14'
  AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
UNION
SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
       p.sales_settlement_amount, p.invoice_no, p.created_datetime
FROM purchase p
WHERE p.shop_id = 144 AND p.invoice_original_amount > 0
  AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-12'
  AND EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)

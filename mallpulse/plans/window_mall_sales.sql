-- Counted sales of [2015-12-07, 2015-12-14) at the mall report's shops, with their mall name.
SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
       p.sales_settlement_amount, p.invoice_no, p.created_datetime, m.name_sc AS mall_name
FROM purchase p
JOIN shop s ON s.shop_id = p.shop_id AND s.shop_id NOT IN (49, 58, 160, 161)
JOIN mall m ON m.mall_id = s.mall_id
WHERE p.invoice_original_amount > 0
  AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-14'
  AND NOT EXISTS (SELECT 1 FROM loyalty_member lm
                  WHERE lm.member_id = p.member_id AND lm.status IS NOT NULL AND lm.status <> 0)

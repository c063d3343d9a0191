-- First purchases of every pair, computed afresh.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
)
SELECT 'shop' AS level, shop_id AS place_id, member_id, min(transaction_datetime) AS first_purchase
FROM counted WHERE member_id IS NOT NULL GROUP BY shop_id, member_id
UNION ALL
SELECT 'mall', s.mall_id, c.member_id, min(c.transaction_datetime)
FROM counted c JOIN shop s ON s.shop_id = c.shop_id JOIN mall m ON m.mall_id = s.mall_id
WHERE c.member_id IS NOT NULL AND s.shop_id NOT IN (49, 58, 160, 161) GROUP BY s.mall_id, c.member_id

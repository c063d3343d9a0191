-- All-time distinct buyers per mall name before 2015-12-14.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
shops AS (
    SELECT s.shop_id, m.name_sc AS mall_name
    FROM shop s JOIN mall m ON m.mall_id = s.mall_id
    WHERE s.shop_id NOT IN (49, 58, 160, 161)
)
SELECT sh.mall_name, CAST(count(DISTINCT p.member_id) AS BIGINT) AS cum_unique_purchaser
FROM purchase p JOIN shops sh ON sh.shop_id = p.shop_id
WHERE p.invoice_original_amount > 0 AND p.transaction_datetime < TIMESTAMP '2015-12-14'
  AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
GROUP BY sh.mall_name

-- Shops with counted sales before 2015-12-14 that have no tenant report row.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT p.shop_id, count(*) AS sales
    FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime < TIMESTAMP '2015-12-14'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
    GROUP BY p.shop_id
),
listed AS (
    SELECT DISTINCT s.shop_id
    FROM shop s
    JOIN shop_category cat ON cat.category_id = s.category_id
    JOIN mall m ON m.mall_id = s.mall_id AND m.is_mall = 1
    JOIN contract_shop_mapping csm ON csm.shop_id = s.shop_id
    JOIN contract c ON c.contract_id = csm.contract_id AND c.status = 0
)
SELECT s.shop_id,
       CASE
           WHEN NOT EXISTS (SELECT 1 FROM shop_category cat WHERE cat.category_id = s.category_id) THEN 'no_category'
           WHEN NOT EXISTS (SELECT 1 FROM mall m WHERE m.mall_id = s.mall_id AND m.is_mall = 1) THEN 'not_real_mall'
           ELSE 'no_active_contract'
       END AS reason,
       CAST(k.sales AS BIGINT) AS sales
FROM shop s
JOIN counted k ON k.shop_id = s.shop_id
WHERE s.shop_id NOT IN (49, 58, 160, 161)
  AND s.shop_id NOT IN (SELECT shop_id FROM listed)

SELECT s.shop_id, s.shop_code, s.name_sc AS shop_name, m.name_sc AS mall_name,
       cat.name_sc AS category_sc,
       CASE c.contract_type
           WHEN 0 THEN '积分' WHEN 1 THEN '优惠券' WHEN 2 THEN '折扣'
           WHEN 3 THEN '礼品' WHEN 4 THEN '非合作'
           ELSE CAST(c.contract_type AS VARCHAR)
       END AS contract_type
FROM shop s
JOIN shop_category cat ON cat.category_id = s.category_id
JOIN mall m ON m.mall_id = s.mall_id AND m.is_mall = 1
JOIN contract_shop_mapping csm ON csm.shop_id = s.shop_id
JOIN contract c ON c.contract_id = csm.contract_id AND c.status = 0
WHERE s.shop_id NOT IN (49, 58, 160, 161)

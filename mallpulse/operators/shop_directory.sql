SELECT s.shop_id, m.name_sc AS mall_name
FROM shop s
JOIN mall m ON m.mall_id = s.mall_id
WHERE s.shop_id NOT IN (49, 58, 160, 161)

SELECT s.shop_id, CAST(count(*) AS BIGINT) AS tenant_rows, CAST(count(DISTINCT c.contract_id) AS BIGINT) AS contracts
FROM shop s
JOIN shop_category cat ON cat.category_id = s.category_id
JOIN mall m ON m.mall_id = s.mall_id AND m.is_mall = 1
JOIN contract_shop_mapping csm ON csm.shop_id = s.shop_id
JOIN contract c ON c.contract_id = csm.contract_id AND c.status = 0
WHERE s.shop_id NOT IN (49, 58, 160, 161)
GROUP BY s.shop_id
HAVING count(*) >= 2

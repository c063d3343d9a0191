SELECT c.contract_id, c.contract_type, csm.shop_id
FROM contract_shop_mapping csm
JOIN contract c ON c.contract_id = csm.contract_id
WHERE c.status = 0

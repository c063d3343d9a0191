SELECT c.contract_id, c.contract_type,
       CAST((SELECT count(DISTINCT csm.shop_id) FROM contract_shop_mapping csm
             WHERE csm.contract_id = c.contract_id) AS BIGINT) AS mapped_shops
FROM contract c
WHERE c.status = 0 AND (c.contract_type IS NULL OR c.contract_type NOT IN (0, 1, 2, 3, 4))

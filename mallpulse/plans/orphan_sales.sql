SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime,
       NOT EXISTS (SELECT 1 FROM shop s WHERE s.shop_id = p.shop_id) AS unknown_shop,
       (p.member_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM loyalty_member m WHERE m.member_id = p.member_id)) AS unknown_member
FROM purchase p
WHERE NOT EXISTS (SELECT 1 FROM shop s WHERE s.shop_id = p.shop_id)
   OR (p.member_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loyalty_member m WHERE m.member_id = p.member_id))

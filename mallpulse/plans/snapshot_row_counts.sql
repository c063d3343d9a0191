SELECT 'loyalty_member' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM loyalty_member
UNION ALL SELECT 'mall', count(*) FROM mall
UNION ALL SELECT 'shop', count(*) FROM shop
UNION ALL SELECT 'shop_category', count(*) FROM shop_category
UNION ALL SELECT 'contract', count(*) FROM contract
UNION ALL SELECT 'contract_shop_mapping', count(*) FROM contract_shop_mapping
UNION ALL SELECT 'purchase', count(*) FROM purchase
UNION ALL SELECT 'point_issue', count(*) FROM point_issue
UNION ALL SELECT 'coupon', count(*) FROM coupon

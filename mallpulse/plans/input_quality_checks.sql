WITH parsed AS (
@signup_times@
)
SELECT 'purchase' AS table_name, 'repeated_row' AS "check",
       CAST((SELECT count(*) FROM purchase) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase)) AS BIGINT) AS failed_rows
UNION ALL SELECT 'purchase', 'unknown_shop',
       (SELECT count(*) FROM purchase p WHERE NOT EXISTS (SELECT 1 FROM shop s WHERE s.shop_id = p.shop_id))
UNION ALL SELECT 'purchase', 'unknown_member',
       (SELECT count(*) FROM purchase p WHERE p.member_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM loyalty_member m WHERE m.member_id = p.member_id))
UNION ALL SELECT 'purchase', 'no_member', (SELECT count(*) FROM purchase WHERE member_id IS NULL)
UNION ALL SELECT 'purchase', 'non_positive_invoice',
       (SELECT count(*) FROM purchase WHERE invoice_original_amount IS NULL OR invoice_original_amount <= 0)
UNION ALL SELECT 'purchase', 'no_time', (SELECT count(*) FROM purchase WHERE transaction_datetime IS NULL)
UNION ALL SELECT 'point_issue', 'repeated_row',
       (SELECT count(*) FROM point_issue) - (SELECT count(*) FROM (SELECT DISTINCT * FROM point_issue))
UNION ALL SELECT 'point_issue', 'unknown_sale',
       (SELECT count(*) FROM point_issue pi WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.sales_id = pi.sales_id))
UNION ALL SELECT 'loyalty_member', 'bad_signup_time', (SELECT count(*) FROM parsed WHERE ts IS NULL)
UNION ALL SELECT 'loyalty_member', 'unlisted_source',
       (SELECT count(*) FROM loyalty_member
        WHERE member_source IS NULL OR member_source NOT IN ('08', '03', '09', '02', '07', '05'))
UNION ALL SELECT 'shop', 'unknown_mall',
       (SELECT count(*) FROM shop s WHERE NOT EXISTS (SELECT 1 FROM mall m WHERE m.mall_id = s.mall_id))
UNION ALL SELECT 'shop', 'unknown_category',
       (SELECT count(*) FROM shop s
        WHERE NOT EXISTS (SELECT 1 FROM shop_category c WHERE c.category_id = s.category_id))
UNION ALL SELECT 'contract_shop_mapping', 'repeated_row',
       (SELECT count(*) FROM contract_shop_mapping)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_shop_mapping))
UNION ALL SELECT 'contract_shop_mapping', 'unknown_shop',
       (SELECT count(*) FROM contract_shop_mapping csm
        WHERE NOT EXISTS (SELECT 1 FROM shop s WHERE s.shop_id = csm.shop_id))
UNION ALL SELECT 'contract_shop_mapping', 'unknown_contract',
       (SELECT count(*) FROM contract_shop_mapping csm
        WHERE NOT EXISTS (SELECT 1 FROM contract c WHERE c.contract_id = csm.contract_id))
UNION ALL SELECT 'contract', 'unmapped_type',
       (SELECT count(*) FROM contract WHERE contract_type IS NULL OR contract_type NOT IN (0, 1, 2, 3, 4))

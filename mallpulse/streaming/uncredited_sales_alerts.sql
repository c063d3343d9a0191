WITH counted AS (
    SELECT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL AND p.member_id IS NOT NULL
      AND p.member_id NOT IN (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0)
),
standing AS (
    SELECT * FROM counted QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY created_datetime) = 1
)
SELECT s.sales_id, s.shop_id, s.member_id, s.transaction_datetime, s.sales_settlement_amount FROM standing s
WHERE s.transaction_datetime + INTERVAL 3 DAY < (SELECT least((SELECT max(created_datetime) FROM purchase), (SELECT max(created_datetime) FROM point_issue)))
  AND NOT EXISTS (SELECT 1 FROM point_issue i WHERE i.sales_id = s.sales_id AND i.created_datetime <= s.transaction_datetime + INTERVAL 3 DAY)

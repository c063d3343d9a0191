SELECT c.coupon_id, c.redeem_sales_id, c.coupon_redeem_datetime
FROM coupon c
WHERE c.redeem_sales_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM purchase p WHERE p.sales_id = c.redeem_sales_id)

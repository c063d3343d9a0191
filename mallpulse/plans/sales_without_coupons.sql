WITH window_sales AS (
@window_mall_sales@
)
SELECT w.*
FROM window_sales w
WHERE NOT EXISTS (
    SELECT 1 FROM coupon c
    WHERE c.redeem_sales_id = w.sales_id
      AND c.coupon_redeem_datetime >= TIMESTAMP '2015-12-07' AND c.coupon_redeem_datetime < TIMESTAMP '2015-12-14')

WITH window_sales AS (
@window_mall_sales@
),
flagged AS (
    SELECT w.*, EXISTS (
        SELECT 1 FROM coupon c
        WHERE c.redeem_sales_id = w.sales_id
          AND c.coupon_redeem_datetime >= TIMESTAMP '2015-12-07'
          AND c.coupon_redeem_datetime < TIMESTAMP '2015-12-14') AS has_coupon
    FROM window_sales w
)
SELECT mall_name,
       CAST(count(*) FILTER (WHERE has_coupon) AS BIGINT) AS coupon_transactions,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (WHERE has_coupon), 0) AS DECIMAL(28, 2)) AS coupon_amount,
       CAST(count(*) FILTER (WHERE NOT has_coupon) AS BIGINT) AS other_transactions,
       CAST(coalesce(sum(sales_settlement_amount) FILTER (WHERE NOT has_coupon), 0) AS DECIMAL(28, 2)) AS other_amount
FROM flagged
GROUP BY mall_name

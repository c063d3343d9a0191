-- Per mall name, window points on window sales, week [2015-12-07, 2015-12-14).
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
shops AS (
    SELECT s.shop_id, m.name_sc AS mall_name
    FROM shop s JOIN mall m ON m.mall_id = s.mall_id
    WHERE s.shop_id NOT IN (49, 58, 160, 161)
),
window_sales AS (
    SELECT p.sales_id, sh.mall_name
    FROM purchase p JOIN shops sh ON sh.shop_id = p.shop_id
    WHERE p.invoice_original_amount > 0
      AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-14'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
window_points AS (
    SELECT pi.sales_id, pi.point
    FROM point_issue pi
    WHERE pi.created_datetime >= TIMESTAMP '2015-12-07' AND pi.created_datetime < TIMESTAMP '2015-12-14'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id)
)
SELECT w.mall_name, CAST(sum(pt.point) AS BIGINT) AS total_point_issue
FROM window_sales w JOIN window_points pt ON pt.sales_id = w.sales_id
GROUP BY w.mall_name

-- Mall sales report for the window [@start@, @end@); @mall_filter@ narrows the sites.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
shops AS (
    SELECT s.shop_id, m.name_sc AS mall_name
    FROM shop s JOIN mall m ON m.mall_id = s.mall_id @mall_filter@
    WHERE s.shop_id NOT IN (49, 58, 160, 161)
),
counted AS (
    SELECT p.sales_id, p.member_id, p.transaction_datetime, p.sales_settlement_amount, sh.mall_name
    FROM purchase p JOIN shops sh ON sh.shop_id = p.shop_id
    WHERE p.invoice_original_amount > 0
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
window_sales AS (
    SELECT * FROM counted
    WHERE transaction_datetime >= TIMESTAMP '@start@' AND transaction_datetime < TIMESTAMP '@end@'
),
window_points AS (
    SELECT pi.sales_id, pi.point
    FROM point_issue pi
    WHERE pi.created_datetime >= TIMESTAMP '@start@' AND pi.created_datetime < TIMESTAMP '@end@'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id)
),
sales_data AS (
    SELECT mall_name, count(DISTINCT member_id) AS n_uniq_member,
           sum(sales_settlement_amount) AS total_purchase, count(*) AS n_transaction
    FROM window_sales GROUP BY mall_name
),
point_data AS (
    SELECT w.mall_name, sum(pt.point) AS total_point_issue
    FROM window_sales w JOIN window_points pt ON pt.sales_id = w.sales_id
    GROUP BY w.mall_name
),
cum AS (
    SELECT mall_name, count(DISTINCT member_id) AS cum_unique_purchaser
    FROM counted WHERE transaction_datetime < TIMESTAMP '@end@'
    GROUP BY mall_name
)
SELECT coalesce(c.mall_name, '0') AS mall_name,
       CAST(coalesce(s.n_uniq_member, 0) AS BIGINT) AS n_uniq_member,
       CAST(coalesce(s.total_purchase, 0) AS DECIMAL(28, 2)) AS total_purchase,
       CAST(coalesce(s.n_transaction, 0) AS BIGINT) AS n_transaction,
       coalesce(CAST(s.total_purchase AS DOUBLE) / s.n_transaction, 0) AS avg_transaction_amount,
       CAST(coalesce(pd.total_point_issue, 0) AS BIGINT) AS total_point_issue,
       CAST(coalesce(c.cum_unique_purchaser, 0) AS BIGINT) AS cum_unique_purchaser
FROM cum c
LEFT JOIN sales_data s ON s.mall_name IS NOT DISTINCT FROM c.mall_name
LEFT JOIN point_data pd ON pd.mall_name IS NOT DISTINCT FROM c.mall_name
WHERE EXISTS (SELECT 1 FROM window_sales)
ORDER BY 1

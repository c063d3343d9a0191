-- Weekly mall sales reports for ends 2015-01-05, 2015-01-12, ... 2017-01-02.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
ends AS (
    SELECT CAST(x AS DATE) AS end_date
    FROM range(TIMESTAMP '2015-01-05', TIMESTAMP '2017-01-03', INTERVAL 7 DAY) t(x)
),
shops AS (
    SELECT s.shop_id, m.name_sc AS mall_name
    FROM shop s JOIN mall m ON m.mall_id = s.mall_id
    WHERE s.shop_id NOT IN (49, 58, 160, 161)
),
counted AS (
    SELECT p.created_datetime, p.sales_id, p.member_id, p.transaction_datetime, p.sales_settlement_amount, sh.mall_name
    FROM purchase p JOIN shops sh ON sh.shop_id = p.shop_id
    WHERE p.invoice_original_amount > 0
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
window_sales AS (
    SELECT e.end_date, c.*
    FROM ends e JOIN counted c
      ON c.transaction_datetime >= e.end_date - INTERVAL 7 DAY AND c.transaction_datetime < e.end_date AND @known@
),
window_points AS (
    SELECT e.end_date, pi.sales_id, pi.point
    FROM ends e JOIN point_issue pi
      ON pi.created_datetime >= e.end_date - INTERVAL 7 DAY AND pi.created_datetime < e.end_date
    WHERE NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id)
),
sales_data AS (
    SELECT end_date, mall_name, count(DISTINCT member_id) AS n_uniq_member,
           sum(sales_settlement_amount) AS total_purchase, count(*) AS n_transaction
    FROM window_sales GROUP BY end_date, mall_name
),
point_data AS (
    SELECT w.end_date, w.mall_name, sum(pt.point) AS total_point_issue
    FROM window_sales w JOIN window_points pt ON pt.end_date = w.end_date AND pt.sales_id = w.sales_id
    GROUP BY w.end_date, w.mall_name
),
cum AS (
    SELECT e.end_date, c.mall_name, count(DISTINCT c.member_id) AS cum_unique_purchaser
    FROM ends e JOIN counted c ON c.transaction_datetime < e.end_date AND @known@
    GROUP BY e.end_date, c.mall_name
)
SELECT c.end_date,
       coalesce(c.mall_name, '0') AS mall_name,
       CAST(coalesce(s.n_uniq_member, 0) AS BIGINT) AS n_uniq_member,
       CAST(coalesce(s.total_purchase, 0) AS DECIMAL(28, 2)) AS total_purchase,
       CAST(coalesce(s.n_transaction, 0) AS BIGINT) AS n_transaction,
       coalesce(CAST(s.total_purchase AS DOUBLE) / s.n_transaction, 0) AS avg_transaction_amount,
       CAST(coalesce(pd.total_point_issue, 0) AS BIGINT) AS total_point_issue,
       CAST(c.cum_unique_purchaser AS BIGINT) AS cum_unique_purchaser
FROM cum c
LEFT JOIN sales_data s ON s.end_date = c.end_date AND s.mall_name IS NOT DISTINCT FROM c.mall_name
LEFT JOIN point_data pd ON pd.end_date = c.end_date AND pd.mall_name IS NOT DISTINCT FROM c.mall_name
WHERE EXISTS (SELECT 1 FROM window_sales w WHERE w.end_date = c.end_date)
ORDER BY 1, 2

WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
sales AS (
    SELECT DISTINCT shop_id, CAST(date_trunc('month', transaction_datetime) AS DATE) AS sale_month, sales_id
    FROM counted WHERE member_id IS NOT NULL
),
credited AS (
    SELECT sales_id, coalesce(sum(point), 0) AS points FROM point_issue pi
    WHERE NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id) GROUP BY sales_id
)
SELECT s.shop_id, s.sale_month, CAST(count(*) AS BIGINT) AS sales, CAST(count(c.sales_id) AS BIGINT) AS credited_sales,
       CAST(coalesce(sum(c.points), 0) AS BIGINT) AS points
FROM sales s LEFT JOIN credited c ON c.sales_id = s.sales_id
GROUP BY s.shop_id, s.sale_month

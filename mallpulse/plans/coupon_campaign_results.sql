WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
issued AS (SELECT *, CAST(date_trunc('month', issued_datetime) AS DATE) AS issue_month FROM coupon),
used AS (
    SELECT k.coupon_type, k.issue_month, count(*) AS transactions, sum(c.sales_settlement_amount) AS amount
    FROM (SELECT DISTINCT coupon_type, issue_month, redeem_sales_id FROM issued WHERE coupon_redeem_datetime IS NOT NULL) k
    JOIN counted c ON c.sales_id = k.redeem_sales_id
    GROUP BY k.coupon_type, k.issue_month
)
SELECT i.coupon_type, i.issue_month, CAST(count(*) AS BIGINT) AS issued,
       CAST(count(i.coupon_redeem_datetime) AS BIGINT) AS redeemed,
       CAST(coalesce(sum(CASE WHEN i.coupon_redeem_datetime IS NOT NULL THEN i.coupon_value END), 0) AS DECIMAL(28, 2)) AS redeemed_value,
       CAST(coalesce(any_value(u.transactions), 0) AS BIGINT) AS transactions,
       CAST(coalesce(any_value(u.amount), 0) AS DECIMAL(28, 2)) AS amount
FROM issued i LEFT JOIN used u ON u.coupon_type = i.coupon_type AND u.issue_month = i.issue_month
GROUP BY i.coupon_type, i.issue_month

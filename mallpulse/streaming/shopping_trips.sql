WITH sales AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL AND p.member_id IS NOT NULL AND p.shop_id NOT IN (49, 58, 160, 161)
      AND p.member_id NOT IN (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0)
),
paused AS (
    SELECT *, CASE WHEN transaction_datetime - lag(transaction_datetime) OVER w <= INTERVAL 3 HOUR THEN 0 ELSE 1 END AS is_start
    FROM sales WINDOW w AS (PARTITION BY member_id ORDER BY transaction_datetime)
),
numbered AS (
    SELECT *, sum(is_start) OVER (PARTITION BY member_id ORDER BY transaction_datetime, is_start DESC ROWS UNBOUNDED PRECEDING) AS trip FROM paused
)
SELECT member_id, min(transaction_datetime) AS trip_start, max(transaction_datetime) AS trip_end, count(DISTINCT shop_id) AS shops,
       count(*) AS transactions, CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28, 2)) AS amount
FROM numbered GROUP BY member_id, trip

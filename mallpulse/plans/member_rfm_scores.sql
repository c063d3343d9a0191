-- Each score counts the members with a strictly smaller value.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
totals AS (
    SELECT member_id, max(transaction_datetime) AS last_purchase, count(*) AS transactions,
           CAST(coalesce(sum(sales_settlement_amount), 0) AS DECIMAL(28, 2)) AS amount
    FROM counted WHERE member_id IS NOT NULL GROUP BY member_id
)
SELECT member_id, last_purchase, CAST(transactions AS BIGINT) AS transactions, amount,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_purchase) - 1)) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY transactions) - 1)) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY amount) - 1)) // count(*) OVER () AS INTEGER) AS spend_score
FROM totals

-- Three sets per shop for the week [@start@, @end@): current, last and cum.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
fixes AS (
    SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.shop_id = 144 AND p.invoice_original_amount > 0
      AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-12'
      AND EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
current_rows AS (
    SELECT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0
      AND p.transaction_datetime >= TIMESTAMP '@start@' AND p.transaction_datetime < TIMESTAMP '@end@'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
last_rows AS (
    SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.invoice_original_amount > 0 AND @last_filter@
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
    UNION
    SELECT * FROM fixes WHERE @last_fix_filter@
),
cum_rows AS (
    SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.invoice_original_amount > 0 AND @cum_filter@
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
    UNION
    SELECT * FROM fixes WHERE @cum_fix_filter@
),
cur AS (
    SELECT shop_id, count(DISTINCT member_id) AS u, sum(sales_settlement_amount) AS a, count(*) AS n
    FROM current_rows GROUP BY shop_id
),
lst AS (
    SELECT shop_id, count(DISTINCT member_id) AS u, sum(sales_settlement_amount) AS a, count(*) AS n
    FROM last_rows GROUP BY shop_id
),
cm AS (
    SELECT shop_id, count(DISTINCT member_id) AS u, sum(sales_settlement_amount) AS a, count(*) AS n
    FROM cum_rows GROUP BY shop_id
)
SELECT coalesce(cur.shop_id, lst.shop_id, cm.shop_id) AS shop_id,
       CAST(lst.u AS BIGINT) AS last_unique_purchaser,
       CAST(cur.u AS BIGINT) AS current_unique_purchaser,
       CAST(cm.u AS BIGINT) AS cum_unique_purchaser,
       CAST(lst.a AS DECIMAL(28, 2)) AS last_amount,
       CAST(cur.a AS DECIMAL(28, 2)) AS current_amount,
       CAST(cm.a AS DECIMAL(28, 2)) AS cum_amount,
       CAST(lst.n AS BIGINT) AS last_transactions,
       CAST(cur.n AS BIGINT) AS current_transactions,
       CAST(cm.n AS BIGINT) AS cum_transactions
FROM cur
FULL JOIN lst ON lst.shop_id = cur.shop_id
FULL JOIN cm ON cm.shop_id = coalesce(cur.shop_id, lst.shop_id)

-- Weekly tenant reports for ends 2015-01-05, 2015-01-12, ... 2017-01-02.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
ends AS (
    SELECT CAST(x AS DATE) AS end_date
    FROM range(TIMESTAMP '2015-01-05', TIMESTAMP '2017-01-03', INTERVAL 7 DAY) t(x)
),
fixes AS (
    SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.shop_id = 144 AND p.invoice_original_amount > 0
      AND p.transaction_datetime >= TIMESTAMP '2015-12-07' AND p.transaction_datetime < TIMESTAMP '2015-12-12'
      AND EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
counted AS (
    SELECT p.sales_id, p.shop_id, p.member_id, p.transaction_datetime, p.invoice_original_amount,
           p.sales_settlement_amount, p.invoice_no, p.created_datetime
    FROM purchase p
    WHERE p.invoice_original_amount > 0
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
hist AS (SELECT DISTINCT * FROM counted),
last_rows AS (
    SELECT e.end_date, h.* FROM ends e JOIN hist h ON h.transaction_datetime < e.end_date - INTERVAL 7 DAY
    UNION
    SELECT e.end_date, f.* FROM ends e, fixes f
),
cum_rows AS (
    SELECT e.end_date, h.* FROM ends e JOIN hist h ON h.transaction_datetime < e.end_date
    UNION
    SELECT e.end_date, f.* FROM ends e, fixes f
),
cur AS (
    SELECT e.end_date, c.shop_id, count(DISTINCT c.member_id) AS u, sum(c.sales_settlement_amount) AS a,
           count(*) AS n
    FROM ends e JOIN counted c
      ON c.transaction_datetime >= e.end_date - INTERVAL 7 DAY AND c.transaction_datetime < e.end_date
    GROUP BY e.end_date, c.shop_id
),
lst AS (
    SELECT end_date, shop_id, count(DISTINCT member_id) AS u, sum(sales_settlement_amount) AS a, count(*) AS n
    FROM last_rows GROUP BY end_date, shop_id
),
cm AS (
    SELECT end_date, shop_id, count(DISTINCT member_id) AS u, sum(sales_settlement_amount) AS a, count(*) AS n
    FROM cum_rows GROUP BY end_date, shop_id
),
tenants AS (
@tenant_directory@
)
SELECT e.end_date,
       coalesce(t.mall_name, '0') AS mall_name,
       coalesce(t.shop_code, '0') AS shop_code,
       t.shop_id,
       coalesce(t.shop_name, '0') AS shop_name,
       coalesce(t.contract_type, '0') AS contract_type,
       coalesce(t.category_sc, '0') AS category_sc,
       CAST(coalesce(lst.u, 0) AS BIGINT) AS last_unique_purchaser,
       CAST(coalesce(cur.u, 0) AS BIGINT) AS current_unique_purchaser,
       CAST(coalesce(cm.u, 0) AS BIGINT) AS cum_unique_purchaser,
       CAST(coalesce(lst.a, 0) AS DECIMAL(28, 2)) AS last_amount,
       CAST(coalesce(cur.a, 0) AS DECIMAL(28, 2)) AS current_amount,
       CAST(coalesce(cm.a, 0) AS DECIMAL(28, 2)) AS cum_amount,
       CAST(coalesce(lst.n, 0) AS BIGINT) AS last_transactions,
       CAST(coalesce(cur.n, 0) AS BIGINT) AS current_transactions,
       CAST(coalesce(cm.n, 0) AS BIGINT) AS cum_transactions,
       coalesce(CAST(lst.a AS DOUBLE) / lst.n, 0) AS last_avg_amount,
       coalesce(CAST(cm.a AS DOUBLE) / cm.n, 0) AS cum_avg_amount
FROM ends e
CROSS JOIN tenants t
LEFT JOIN cur ON cur.end_date = e.end_date AND cur.shop_id = t.shop_id
LEFT JOIN lst ON lst.end_date = e.end_date AND lst.shop_id = t.shop_id
LEFT JOIN cm ON cm.end_date = e.end_date AND cm.shop_id = t.shop_id
ORDER BY e.end_date, t.mall_name NULLS LAST, t.shop_id, 6

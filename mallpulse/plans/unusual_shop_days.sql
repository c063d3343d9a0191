WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
daily AS (
    SELECT shop_id, CAST(transaction_datetime AS DATE) AS sale_date, coalesce(sum(sales_settlement_amount), 0) AS amount
    FROM counted GROUP BY 1, 2
),
days AS (
    SELECT s.shop_id, s.first_day, CAST(unnest(range(s.first_day, l.last_day + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS sale_date
    FROM (SELECT shop_id, CAST(min(sale_date) AS TIMESTAMP) AS first_day FROM daily GROUP BY 1) s,
         (SELECT CAST(max(sale_date) AS TIMESTAMP) AS last_day FROM daily) l
),
filled AS (
    SELECT d.shop_id, d.first_day, d.sale_date, coalesce(a.amount, 0) AS amount
    FROM days d LEFT JOIN daily a ON a.shop_id = d.shop_id AND a.sale_date = d.sale_date
),
usual AS (
    SELECT f.shop_id, f.sale_date, any_value(f.amount) AS amount,
           CAST(list_sum(list_slice(list_sort(list(b.amount)), 4, 5)) / 2 AS DECIMAL(28, 3)) AS usual_amount
    FROM filled f JOIN range(1, 9) w(n) ON TRUE
    JOIN filled b ON b.shop_id = f.shop_id AND b.sale_date = f.sale_date - CAST(7 * w.n AS INTEGER)
    WHERE f.sale_date >= f.first_day + INTERVAL 56 DAY
    GROUP BY f.shop_id, f.sale_date
)
SELECT shop_id, sale_date, CAST(amount AS DECIMAL(28, 2)) AS amount, usual_amount,
       CASE WHEN amount >= 3 * usual_amount THEN 'high' ELSE 'low' END AS direction
FROM usual
WHERE usual_amount > 0 AND (amount >= 3 * usual_amount OR 3 * amount <= usual_amount)

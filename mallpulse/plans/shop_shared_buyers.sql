-- Every member's pairs of shops, one by one.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
visits AS (
    SELECT DISTINCT c.shop_id, c.member_id
    FROM counted c JOIN shop s ON s.shop_id = c.shop_id JOIN mall m ON m.mall_id = s.mall_id
    WHERE c.member_id IS NOT NULL AND c.shop_id NOT IN (49, 58, 160, 161)
),
buyers AS (SELECT shop_id, count(*) AS n FROM visits GROUP BY shop_id)
SELECT a.shop_id AS shop_a, b.shop_id AS shop_b, CAST(count(*) AS BIGINT) AS shared_buyers,
       CAST(any_value(x.n) AS BIGINT) AS buyers_a, CAST(any_value(y.n) AS BIGINT) AS buyers_b
FROM visits a JOIN visits b ON a.member_id = b.member_id AND a.shop_id < b.shop_id
JOIN buyers x ON x.shop_id = a.shop_id JOIN buyers y ON y.shop_id = b.shop_id
GROUP BY a.shop_id, b.shop_id

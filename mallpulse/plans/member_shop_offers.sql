-- Every member's shops against every other shop, one by one.
WITH buyers AS (
    SELECT DISTINCT p.member_id, p.shop_id
    FROM purchase p JOIN shop s ON s.shop_id = p.shop_id JOIN mall m ON m.mall_id = s.mall_id
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL AND p.member_id IS NOT NULL
      AND p.shop_id NOT IN (49, 58, 160, 161)
      AND NOT EXISTS (SELECT 1 FROM loyalty_member l WHERE l.member_id = p.member_id AND l.status <> 0)
),
sizes AS (SELECT shop_id, count(*) AS n FROM buyers GROUP BY shop_id),
common AS (
    SELECT a.shop_id AS bought, b.shop_id AS offered, count(*) AS n
    FROM buyers a JOIN buyers b ON a.member_id = b.member_id AND a.shop_id <> b.shop_id
    GROUP BY a.shop_id, b.shop_id
),
likeness AS (
    SELECT bought, offered, 1000000 * c.n // (x.n + y.n - c.n) AS likeness
    FROM common c JOIN sizes x ON x.shop_id = bought JOIN sizes y ON y.shop_id = offered
),
scores AS (
    SELECT b.member_id, l.offered AS shop_id, CAST(sum(l.likeness) AS BIGINT) AS score
    FROM buyers b JOIN likeness l ON l.bought = b.shop_id
    WHERE NOT EXISTS (SELECT 1 FROM buyers o WHERE o.member_id = b.member_id AND o.shop_id = l.offered)
    GROUP BY b.member_id, l.offered HAVING sum(l.likeness) > 0
)
SELECT member_id, CAST(row_number() OVER (PARTITION BY member_id ORDER BY score DESC, shop_id) AS INTEGER) AS rank, shop_id, score
FROM scores QUALIFY rank <= 5

WITH bought AS (
    SELECT DISTINCT p.shop_id, s.mall_id, p.member_id, CAST(date_trunc('week', p.transaction_datetime) AS DATE) AS week_start
    FROM purchase p JOIN shop s ON s.shop_id = p.shop_id JOIN mall m ON m.mall_id = s.mall_id
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL AND p.member_id IS NOT NULL
      AND s.shop_id NOT IN (49, 58, 160, 161)
      AND p.member_id NOT IN (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0)
),
places AS (
    SELECT 'shop' AS level, shop_id AS place_id, member_id, week_start FROM bought
    UNION SELECT 'mall', mall_id, member_id, week_start FROM bought
    UNION SELECT 'all', 0, member_id, week_start FROM bought
),
weeks AS (SELECT DISTINCT level, place_id, week_start FROM places)
SELECT w.level, CAST(w.place_id AS BIGINT) AS place_id, w.week_start,
       count(DISTINCT p.member_id) FILTER (WHERE p.week_start = w.week_start) AS buyers_1,
       count(DISTINCT p.member_id) FILTER (WHERE p.week_start > w.week_start - 28) AS buyers_4,
       count(DISTINCT p.member_id) AS buyers_52
FROM weeks w JOIN places p ON p.level = w.level AND p.place_id = w.place_id AND p.week_start <= w.week_start AND p.week_start > w.week_start - 364
GROUP BY w.level, w.place_id, w.week_start

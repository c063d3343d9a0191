WITH window_sales AS (
@window_mall_sales@
)
SELECT pi.issue_type, CAST(count(*) AS BIGINT) AS point_rows, CAST(sum(pi.point) AS BIGINT) AS points
FROM point_issue pi
WHERE pi.created_datetime >= TIMESTAMP '2015-12-07' AND pi.created_datetime < TIMESTAMP '2015-12-14'
  AND NOT EXISTS (SELECT 1 FROM loyalty_member lm
                  WHERE lm.member_id = pi.member_id AND lm.status IS NOT NULL AND lm.status <> 0)
  AND NOT EXISTS (SELECT 1 FROM window_sales w WHERE w.sales_id = pi.sales_id)
GROUP BY pi.issue_type

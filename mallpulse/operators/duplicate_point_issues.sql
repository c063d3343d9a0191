WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
points AS (
    SELECT pi.sales_id
    FROM point_issue pi
    WHERE pi.created_datetime >= TIMESTAMP '2015-12-07' AND pi.created_datetime < TIMESTAMP '2015-12-14'
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id)
)
SELECT sales_id, CAST(count(*) AS BIGINT) AS point_rows
FROM points
GROUP BY sales_id
HAVING count(*) > 1

-- Points credited in [2015-12-07, 2015-12-14) to members who are not frozen.
WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0)
SELECT pi.sales_id, pi.point AS point_issue
FROM point_issue pi
WHERE pi.created_datetime >= TIMESTAMP '2015-12-07' AND pi.created_datetime < TIMESTAMP '2015-12-14'
  AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = pi.member_id)

SELECT pi.sales_id, CAST(count(*) AS BIGINT) AS point_rows, CAST(sum(pi.point) AS BIGINT) AS total_points
FROM point_issue pi
WHERE NOT EXISTS (SELECT 1 FROM purchase p WHERE p.sales_id = pi.sales_id)
GROUP BY pi.sales_id

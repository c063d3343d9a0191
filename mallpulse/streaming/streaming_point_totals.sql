SELECT CAST(created_datetime AS DATE) AS issue_date, issue_type,
       CAST(count(*) AS BIGINT) AS point_rows, CAST(sum(point) AS BIGINT) AS points,
       CAST(count(DISTINCT member_id) AS BIGINT) AS members
FROM point_issue
GROUP BY CAST(created_datetime AS DATE), issue_type

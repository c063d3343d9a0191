WITH versions AS (SELECT DISTINCT * FROM purchase)
SELECT sales_id, CAST(count(*) AS BIGINT) AS versions,
       min(created_datetime) AS first_created, max(created_datetime) AS last_created
FROM versions
GROUP BY sales_id
HAVING count(*) >= 2

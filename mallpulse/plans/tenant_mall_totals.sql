-- Per mall name of the tenant report for the week ending 2015-12-14, each shop once.
WITH kpis AS (
@shop_period_kpis@
),
tenants AS (
@tenant_directory@
),
shops AS (SELECT DISTINCT shop_id, mall_name FROM tenants)
SELECT s.mall_name,
       CAST(count(*) AS BIGINT) AS tenant_shops,
       CAST(count(*) FILTER (WHERE k.current_transactions > 0) AS BIGINT) AS shops_with_sales,
       CAST(coalesce(sum(k.last_amount), 0) AS DECIMAL(28, 2)) AS last_amount,
       CAST(coalesce(sum(k.current_amount), 0) AS DECIMAL(28, 2)) AS current_amount,
       CAST(coalesce(sum(k.cum_amount), 0) AS DECIMAL(28, 2)) AS cum_amount,
       CAST(coalesce(sum(k.last_transactions), 0) AS BIGINT) AS last_transactions,
       CAST(coalesce(sum(k.current_transactions), 0) AS BIGINT) AS current_transactions,
       CAST(coalesce(sum(k.cum_transactions), 0) AS BIGINT) AS cum_transactions
FROM shops s LEFT JOIN kpis k ON k.shop_id = s.shop_id
GROUP BY s.mall_name

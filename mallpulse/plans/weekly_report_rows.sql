-- Rows published by the weekly run for the week ending 2015-12-14.
SELECT 'member_report' AS report, DATE '2015-12-14' AS end_date,
       CAST((SELECT count(*) FROM (@member_growth_report@)) AS BIGINT) AS row_count
UNION ALL
SELECT 'sales_report', DATE '2015-12-14', CAST((SELECT count(*) FROM (@mall_sales_report@)) AS BIGINT)
UNION ALL
SELECT 'tenant_report', DATE '2015-12-14', CAST((SELECT count(*) FROM (@tenant_report@)) AS BIGINT)

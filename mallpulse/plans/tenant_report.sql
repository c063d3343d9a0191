-- Tenant report for the week [@start@, @end@) with its printed labels.
WITH kpis AS (
@shop_period_kpis@
),
tenants AS (
@tenant_directory@
)
SELECT coalesce(t.mall_name, '0') AS mall_name,
       coalesce(t.shop_code, '0') AS shop_code,
       t.shop_id,
       coalesce(t.shop_name, '0') AS shop_name,
       coalesce(t.contract_type, '0') AS contract_type,
       coalesce(t.category_sc, '0') AS category_sc,
       coalesce(k.last_unique_purchaser, 0) AS last_unique_purchaser,
       coalesce(k.current_unique_purchaser, 0) AS current_unique_purchaser,
       coalesce(k.cum_unique_purchaser, 0) AS cum_unique_purchaser,
       '' AS filler1,
       coalesce(k.last_amount, CAST(0 AS DECIMAL(28, 2))) AS last_amount,
       coalesce(k.current_amount, CAST(0 AS DECIMAL(28, 2))) AS current_amount,
       coalesce(k.cum_amount, CAST(0 AS DECIMAL(28, 2))) AS cum_amount,
       '' AS filler2,
       coalesce(k.last_transactions, 0) AS last_transactions,
       coalesce(k.current_transactions, 0) AS current_transactions,
       coalesce(k.cum_transactions, 0) AS cum_transactions,
       '' AS filler3,
       coalesce(CAST(k.last_amount AS DOUBLE) / k.last_transactions, 0) AS last_avg_amount,
       coalesce(CAST(k.cum_amount AS DOUBLE) / k.cum_transactions, 0) AS cum_avg_amount,
       '@current_month_start@' AS current_month_start,
       '@end_date@' AS current_month_end,
       '@start_date@' AS current_week_start,
       '@end_date@' AS current_week_end,
       '@last_month_start@' AS last_month_start,
       '@current_month_start@' AS last_month_end
FROM tenants t
@kpi_join@ JOIN kpis k ON k.shop_id = t.shop_id
ORDER BY t.mall_name NULLS LAST, t.shop_id, 5

SELECT name_sc AS mall_name, CAST(count(*) AS BIGINT) AS n_malls,
       CAST(count(*) FILTER (WHERE is_mall = 1) AS BIGINT) AS real_malls
FROM mall
GROUP BY name_sc
HAVING count(*) >= 2

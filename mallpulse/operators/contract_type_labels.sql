SELECT contract_id,
       CASE contract_type
           WHEN 0 THEN '积分' WHEN 1 THEN '优惠券' WHEN 2 THEN '折扣'
           WHEN 3 THEN '礼品' WHEN 4 THEN '非合作'
           ELSE CAST(contract_type AS VARCHAR)
       END AS contract_type_label
FROM contract

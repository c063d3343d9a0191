SELECT sales_id, created_datetime, CAST(count(*) AS BIGINT) AS copies
FROM purchase
GROUP BY sales_id, shop_id, member_id, transaction_datetime, invoice_original_amount,
         sales_settlement_amount, invoice_no, created_datetime
HAVING count(*) > 1

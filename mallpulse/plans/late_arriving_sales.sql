-- Window [2015-12-07, 2015-12-14), report run at 2015-12-15 00:00.
SELECT shop_id, CAST(count(*) AS BIGINT) AS late_rows,
       CAST(sum(sales_settlement_amount) AS DECIMAL(28, 2)) AS late_settlement,
       max(created_datetime) AS last_arrival
FROM purchase
WHERE transaction_datetime >= TIMESTAMP '2015-12-07' AND transaction_datetime < TIMESTAMP '2015-12-14'
  AND created_datetime >= TIMESTAMP '2015-12-15'
GROUP BY shop_id

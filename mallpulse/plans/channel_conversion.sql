-- Week [2015-12-07, 2015-12-14): new members per reported channel and day, and those with a
-- counted purchase in the window at or after their sign-up time.
WITH parsed AS (
@signup_times@
),
frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
new_members AS (
    SELECT member_id, member_source, ts, CAST(ts AS DATE) AS mydate
    FROM parsed
    WHERE ts IS NOT NULL AND member_source IN ('08', '03', '09', '02', '07', '05')
      AND CAST(ts AS DATE) >= DATE '2015-12-07' AND CAST(ts AS DATE) < DATE '2015-12-14'
),
days AS (
    SELECT CAST(x AS DATE) AS mydate
    FROM range(TIMESTAMP '2015-12-07', TIMESTAMP '2015-12-14', INTERVAL 1 DAY) t(x)
),
channels AS (SELECT * FROM (VALUES ('08'), ('03'), ('09'), ('02'), ('07'), ('05')) v(code))
SELECT c.code AS member_source, days.mydate,
       CAST((SELECT count(*) FROM new_members n WHERE n.member_source = c.code AND n.mydate = days.mydate)
            AS BIGINT) AS new_members,
       CAST((SELECT count(*) FROM new_members n
             WHERE n.member_source = c.code AND n.mydate = days.mydate
               AND EXISTS (SELECT 1 FROM purchase p
                           WHERE p.member_id = n.member_id AND p.invoice_original_amount > 0
                             AND p.transaction_datetime >= n.ts
                             AND p.transaction_datetime >= TIMESTAMP '2015-12-07'
                             AND p.transaction_datetime < TIMESTAMP '2015-12-14'
                             AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)))
            AS BIGINT) AS buying_members
FROM channels c, days

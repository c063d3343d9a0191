-- Week ending 2015-12-14 (exclusive), reported channels only.
WITH parsed AS (
@signup_times@
),
timed AS (SELECT member_source, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL),
days AS (
    SELECT CAST(x AS DATE) AS mydate
    FROM range(TIMESTAMP '2015-12-07', TIMESTAMP '2015-12-14', INTERVAL 1 DAY) t(x)
),
channels AS (SELECT * FROM (VALUES ('08'), ('03'), ('09'), ('02'), ('07'), ('05')) v(code))
SELECT c.code AS member_source, days.mydate,
       CAST((SELECT count(*) FROM timed WHERE member_source = c.code AND d = days.mydate) AS BIGINT) AS member_count,
       CAST((SELECT count(*) FROM timed WHERE member_source = c.code AND d <= days.mydate) AS BIGINT) AS cum_sum
FROM channels c, days

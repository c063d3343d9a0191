-- Week ending 2015-12-14 (exclusive), every code held by a member with a readable time.
WITH parsed AS (
@signup_times@
),
timed AS (SELECT member_source, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL),
days AS (
    SELECT CAST(x AS DATE) AS mydate
    FROM range(TIMESTAMP '2015-12-07', TIMESTAMP '2015-12-14', INTERVAL 1 DAY) t(x)
),
codes AS (SELECT DISTINCT member_source AS code FROM timed)
SELECT c.code AS member_source, days.mydate,
       CAST((SELECT count(*) FROM timed WHERE member_source IS NOT DISTINCT FROM c.code
             AND d = days.mydate) AS BIGINT) AS member_count,
       CAST((SELECT count(*) FROM timed WHERE member_source IS NOT DISTINCT FROM c.code
             AND d <= days.mydate) AS BIGINT) AS cum_sum
FROM codes c, days

-- Weekly growth reports for ends 2015-01-05, 2015-01-12, ... 2017-01-02.
WITH parsed AS (
@signup_times@
),
timed AS (SELECT member_source, CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL),
days AS (
    SELECT CAST(x AS DATE) AS mydate
    FROM range(TIMESTAMP '2014-12-29', TIMESTAMP '2017-01-02', INTERVAL 1 DAY) t(x)
),
channels AS (SELECT * FROM (VALUES ('08'), ('03'), ('09'), ('02'), ('07'), ('05')) v(code)),
daily AS (
    SELECT member_source, d, count(*) AS n FROM timed
    WHERE member_source IN ('08', '03', '09', '02', '07', '05') GROUP BY member_source, d
),
per_day AS (
    SELECT c.code, days.mydate,
           coalesce((SELECT n FROM daily WHERE member_source = c.code AND d = days.mydate), 0) AS n,
           coalesce((SELECT sum(n) FROM daily WHERE member_source = c.code AND d <= days.mydate), 0) AS cum
    FROM channels c, days
)
SELECT CAST(DATE '2014-12-29' + 7 * (CAST(floor(datediff('day', DATE '2014-12-29', mydate) / 7) AS INTEGER) + 1)
            AS DATE) AS end_date,
       mydate,
       CAST(max(CASE WHEN code = '08' THEN n END) AS BIGINT) AS hq_member,
       CAST(max(CASE WHEN code = '08' THEN cum END) AS BIGINT) AS hq_cum,
       CAST(max(CASE WHEN code = '03' THEN n END) AS BIGINT) AS rh_member,
       CAST(max(CASE WHEN code = '03' THEN cum END) AS BIGINT) AS rh_cum,
       CAST(max(CASE WHEN code = '09' THEN n END) AS BIGINT) AS itiandi_member,
       CAST(max(CASE WHEN code = '09' THEN cum END) AS BIGINT) AS itiandi_cum,
       CAST(max(CASE WHEN code = '02' THEN n END) AS BIGINT) AS tpq_member,
       CAST(max(CASE WHEN code = '02' THEN cum END) AS BIGINT) AS tpq_cum,
       CAST(max(CASE WHEN code = '07' THEN n END) AS BIGINT) AS fstd_member,
       CAST(max(CASE WHEN code = '07' THEN cum END) AS BIGINT) AS fstd_cum,
       CAST(max(CASE WHEN code = '05' THEN n END) AS BIGINT) AS cqtd_member,
       CAST(max(CASE WHEN code = '05' THEN cum END) AS BIGINT) AS cqtd_cum
FROM per_day
GROUP BY mydate
ORDER BY end_date, mydate

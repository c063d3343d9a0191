-- Channel 08 from its first to its last sign-up day.
WITH parsed AS (
@signup_times@
),
timed AS (SELECT CAST(ts AS DATE) AS d FROM parsed WHERE ts IS NOT NULL AND member_source = '08'),
days AS (
    SELECT CAST(x AS DATE) AS mydate
    FROM (SELECT min(d) AS lo, max(d) AS hi FROM timed) b,
         range(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) t(x)
    WHERE b.lo IS NOT NULL
)
SELECT days.mydate,
       CAST((SELECT count(*) FROM timed WHERE d = days.mydate) AS BIGINT) AS member_count,
       CAST((SELECT count(*) FROM timed WHERE d <= days.mydate) AS BIGINT) AS cum_sum
FROM days

WITH parsed AS (
@signup_times@
),
daily AS (
    SELECT member_source, CAST(ts AS DATE) AS signup_date, count(*) AS new_members
    FROM parsed
    WHERE ts IS NOT NULL AND member_source IN ('08', '03', '09', '02', '07', '05')
    GROUP BY member_source, CAST(ts AS DATE)
)
SELECT member_source, signup_date, CAST(new_members AS BIGINT) AS new_members,
       CAST(sum(new_members) OVER (PARTITION BY member_source ORDER BY signup_date) AS BIGINT) AS cum_members
FROM daily

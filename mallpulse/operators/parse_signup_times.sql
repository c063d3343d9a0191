WITH parsed AS (
@signup_times@
)
SELECT member_id, member_source, ts AS created_datetime, status
FROM parsed
WHERE ts IS NOT NULL

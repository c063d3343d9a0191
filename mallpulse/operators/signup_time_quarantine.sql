WITH parsed AS (
@signup_times@
)
SELECT member_id, member_source, raw AS created_datetime
FROM parsed
WHERE ts IS NULL

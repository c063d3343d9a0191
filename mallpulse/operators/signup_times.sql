-- Every member with the sign-up text read as a time (ts), NULL when it is not a valid
-- year-month-day hour:minute:second with '-' or '/' between date parts and an optional fraction.
SELECT member_id, member_source, status, created_datetime AS raw,
       CASE WHEN regexp_full_match(created_datetime,
                 '(\d{4})[-/](\d{1,2})[-/](\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d{1,9})?')
                 AND CAST(substr(created_datetime, 1, 4) AS INTEGER) >= 1
            THEN try_strptime(replace(regexp_extract(created_datetime, '^([^.]*)', 1), '/', '-'),
                              '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(CAST(substr(rpad(coalesce(nullif(
                       regexp_extract(created_datetime, '\.(\d+)$', 1), ''), '0'), 6, '0'), 1, 6) AS BIGINT))
       END AS ts
FROM loyalty_member

WITH frozen AS (SELECT member_id FROM loyalty_member WHERE status IS NOT NULL AND status <> 0),
counted AS (
    SELECT DISTINCT p.* FROM purchase p
    WHERE p.invoice_original_amount > 0 AND p.transaction_datetime IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM frozen f WHERE f.member_id = p.member_id)
),
parsed AS (
@signup_times@
),
cohorts AS (
    SELECT member_id, member_source, CAST(date_trunc('month', ts) AS DATE) AS signup_month
    FROM parsed WHERE ts IS NOT NULL AND member_source IN ('08', '03', '09', '02', '07', '05')
),
sizes AS (SELECT member_source, signup_month, count(*) AS members FROM cohorts GROUP BY ALL),
bought AS (
    SELECT h.member_source, h.signup_month, date_diff('month', h.signup_month, c.transaction_datetime) AS months_since,
           count(DISTINCT c.member_id) AS buyers, sum(c.sales_settlement_amount) AS amount
    FROM cohorts h JOIN counted c ON c.member_id = h.member_id GROUP BY ALL
),
months AS (
    SELECT member_source, signup_month, months_since FROM bought WHERE months_since >= 0
    UNION SELECT member_source, signup_month, 0 FROM sizes
)
SELECT member_source, signup_month, CAST(months_since AS INTEGER) AS months_since, CAST(members AS BIGINT) AS members,
       CAST(coalesce(buyers, 0) AS BIGINT) AS buyers, CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS amount
FROM months JOIN sizes USING (member_source, signup_month) LEFT JOIN bought USING (member_source, signup_month, months_since)

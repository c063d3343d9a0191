SELECT member_source, CAST(count(*) AS BIGINT) AS members
FROM loyalty_member
GROUP BY member_source

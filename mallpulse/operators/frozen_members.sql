SELECT member_id
FROM loyalty_member
WHERE status IS NOT NULL AND status <> 0

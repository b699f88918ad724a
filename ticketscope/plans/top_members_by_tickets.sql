SELECT CAST(row_number() OVER (ORDER BY tickets DESC, member_id) AS INTEGER) AS rank, member_id, tickets
FROM (SELECT member_id, count(*) AS tickets FROM support_tickets WHERE member_id IS NOT NULL GROUP BY member_id) g
ORDER BY tickets DESC, member_id
LIMIT 100

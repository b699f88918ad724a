SELECT t.*, m.age, m.gender, m.state, m.join_date
FROM support_tickets t LEFT JOIN members m ON t.member_id = m.member_id

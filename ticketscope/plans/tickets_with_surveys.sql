SELECT t.*, s.csat_rating, s.comments
FROM support_tickets t
LEFT JOIN survey_responses s ON t.ticket_id = s.ticket_id AND t.member_id = s.member_id

-- needs: ticket_resolution
-- The wide ticket table: three left joins, keys first.
SELECT t.ticket_id, t.member_id, t.agent_id, t.created_at, t.closed_at, t.channel, t.priority, t.status,
       t.resolution_time_min, t.sla_met, a.name, a.team, a.location, a.hire_date,
       m.age, m.gender, m.state, m.join_date, s.csat_rating, s.comments
FROM ticket_resolution t
LEFT JOIN agents a ON t.agent_id = a.agent_id
LEFT JOIN members m ON t.member_id = m.member_id
LEFT JOIN survey_responses s ON t.ticket_id = s.ticket_id AND t.member_id = s.member_id

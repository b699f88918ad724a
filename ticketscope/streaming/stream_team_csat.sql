SELECT a.team, count(*) AS responses,
       CAST((200 * sum(s.csat_rating) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS avg_csat
FROM survey_responses s
JOIN support_tickets t ON s.ticket_id = t.ticket_id AND s.member_id = t.member_id
LEFT JOIN agents a ON t.agent_id = a.agent_id
WHERE s.csat_rating IS NOT NULL
GROUP BY a.team

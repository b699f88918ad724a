SELECT 'support_tickets' AS table_name, ticket_id, 'agent_id' AS column_name, agent_id AS value
FROM support_tickets WHERE agent_id IS NOT NULL AND agent_id NOT IN (SELECT agent_id FROM agents WHERE agent_id IS NOT NULL)
UNION ALL
SELECT 'support_tickets', ticket_id, 'member_id', member_id
FROM support_tickets WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'survey_responses', ticket_id, 'ticket_id', ticket_id
FROM survey_responses WHERE ticket_id NOT IN (SELECT ticket_id FROM support_tickets)

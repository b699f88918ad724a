SELECT t.*, a.name, a.team, a.location, a.hire_date
FROM support_tickets t LEFT JOIN agents a ON t.agent_id = a.agent_id

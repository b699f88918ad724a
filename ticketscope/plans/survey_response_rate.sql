SELECT team, tickets, answered,
       CAST((20000 * answered + tickets) // (2 * tickets) AS DOUBLE) / 100 AS response_pct
FROM (
  SELECT a.team, count(*) AS tickets,
         count(*) FILTER (WHERE t.ticket_id IN (SELECT ticket_id FROM survey_responses)) AS answered
  FROM support_tickets t LEFT JOIN agents a ON t.agent_id = a.agent_id
  GROUP BY a.team
) g

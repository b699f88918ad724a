WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM ticket_updates)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
), cur AS (
  SELECT coalesce(l.ticket_id, t.ticket_id) AS ticket_id,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.created_at ELSE t.created_at END AS created_at,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.closed_at ELSE t.closed_at END AS closed_at,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.agent_id ELSE t.agent_id END AS agent_id,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.member_id ELSE t.member_id END AS member_id
  FROM support_tickets t FULL OUTER JOIN latest l ON t.ticket_id = l.ticket_id
), r AS (
  SELECT *, CASE WHEN (epoch_us(closed_at) // 1000000 - epoch_us(created_at) // 1000000) <= 3600 THEN 1 ELSE 0 END AS sla_met
  FROM cur
)
SELECT a.team, count(*) AS tickets,
       CAST((20000 * sum(r.sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
FROM r
LEFT JOIN agents a ON r.agent_id = a.agent_id
LEFT JOIN members m ON r.member_id = m.member_id
LEFT JOIN survey_responses s ON r.ticket_id = s.ticket_id AND r.member_id = s.member_id
GROUP BY a.team

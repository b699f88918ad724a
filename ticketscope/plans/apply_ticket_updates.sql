WITH latest AS (
  SELECT * FROM (SELECT DISTINCT * FROM ticket_updates)
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(l.ticket_id, t.ticket_id) AS ticket_id,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.created_at ELSE t.created_at END AS created_at,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.closed_at ELSE t.closed_at END AS closed_at,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.channel ELSE t.channel END AS channel,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.agent_id ELSE t.agent_id END AS agent_id,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.member_id ELSE t.member_id END AS member_id,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.priority ELSE t.priority END AS priority,
       CASE WHEN l.ticket_id IS NOT NULL THEN l.status ELSE t.status END AS status,
       l.change_id AS last_change_id
FROM support_tickets t FULL OUTER JOIN latest l ON t.ticket_id = l.ticket_id

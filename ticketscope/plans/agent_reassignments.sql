-- The snapshot's agent comes first where the snapshot was taken before the first change.
WITH ch AS (SELECT DISTINCT ticket_id, changed_at, change_id, agent_id FROM ticket_updates),
begins AS (SELECT ticket_id, min(changed_at) AS first_at FROM ch GROUP BY ticket_id),
seq AS (
  SELECT t.ticket_id, 0 AS ord, NULL::TIMESTAMP AS changed_at, NULL::BIGINT AS change_id, t.agent_id
  FROM support_tickets t JOIN begins b ON t.ticket_id = b.ticket_id
  WHERE t.closed_at IS NULL OR t.closed_at <= b.first_at
  UNION ALL
  SELECT ticket_id, 1, changed_at, change_id, agent_id FROM ch
),
pos AS (
  SELECT *, row_number() OVER w AS p, lag(agent_id) OVER w AS prev
  FROM seq WINDOW w AS (PARTITION BY ticket_id ORDER BY ord, changed_at, change_id)
)
SELECT ticket_id, count(change_id) AS changes,
       count(*) FILTER (WHERE p > 1 AND agent_id IS DISTINCT FROM prev) AS reassignments,
       arg_min_null(agent_id, p) AS first_agent, arg_max_null(agent_id, p) AS last_agent
FROM pos GROUP BY ticket_id

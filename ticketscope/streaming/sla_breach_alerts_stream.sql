WITH events AS (
  SELECT DISTINCT event_id, ticket_id, event, date_trunc('second', occurred_at) AS happened, agent_id FROM ticket_events
),
opened AS (
  SELECT ticket_id, agent_id, happened AS opened_at, happened + INTERVAL 60 MINUTES AS due_at
  FROM events WHERE event = 'opened'
  QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY happened, event_id) = 1
),
last AS (
  SELECT o.ticket_id, e.event
  FROM opened o JOIN events e ON e.ticket_id = o.ticket_id AND e.happened <= o.due_at AND e.event IN ('opened', 'closed', 'reopened')
  QUALIFY row_number() OVER (PARTITION BY o.ticket_id ORDER BY e.happened DESC, e.event_id DESC) = 1
)
SELECT o.ticket_id, o.agent_id, o.opened_at, o.due_at
FROM opened o JOIN last l ON l.ticket_id = o.ticket_id
WHERE l.event <> 'closed' AND o.due_at < (SELECT max(happened) FROM events)

WITH ch AS (SELECT DISTINCT ticket_id, changed_at, change_id, agent_id, status FROM ticket_updates),
pos AS (
  SELECT ch.*, lag(ch.status) OVER w AS prev, lag(ch.changed_at) OVER w AS prev_at, row_number() OVER w AS p,
         t.closed_at AS snap_closed
  FROM ch LEFT JOIN (SELECT ticket_id, closed_at FROM support_tickets) t ON ch.ticket_id = t.ticket_id
  WINDOW w AS (PARTITION BY ch.ticket_id ORDER BY ch.changed_at, ch.change_id)
),
per_ticket AS (
  SELECT ticket_id,
         count(*) FILTER (WHERE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('open', 'pending')
           AND ((p > 1 AND lower(regexp_replace(prev, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('closed', 'resolved'))
                OR (snap_closed < changed_at AND (prev_at IS NULL OR prev_at < snap_closed)))) AS reopenings,
         arg_max_null(agent_id, p) AS agent_id
  FROM pos GROUP BY ticket_id
)
SELECT a.team, count(*) AS changed_tickets, count(*) FILTER (WHERE reopenings > 0) AS reopened_tickets,
       CAST(sum(reopenings) AS BIGINT) AS reopenings,
       CAST((20000 * count(*) FILTER (WHERE reopenings > 0) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS reopen_pct
FROM per_ticket r LEFT JOIN agents a ON r.agent_id = a.agent_id
GROUP BY a.team

WITH ch AS (SELECT DISTINCT ticket_id, changed_at, change_id, agent_id, status, created_at, closed_at FROM ticket_updates),
latest AS (
  SELECT * FROM ch QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
),
cur AS (
  SELECT coalesce(l.ticket_id, t.ticket_id) AS ticket_id,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.created_at ELSE t.created_at END AS created_at,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.closed_at ELSE t.closed_at END AS closed_at,
         CASE WHEN l.ticket_id IS NOT NULL THEN l.agent_id ELSE t.agent_id END AS agent_id
  FROM support_tickets t FULL OUTER JOIN latest l ON t.ticket_id = l.ticket_id
),
pos AS (
  SELECT ch.*, lag(ch.agent_id) OVER w AS prev_agent, lag(ch.status) OVER w AS prev,
         lag(ch.changed_at) OVER w AS prev_at, row_number() OVER w AS p, s.closed_at AS snap_closed
  FROM ch LEFT JOIN (SELECT ticket_id, closed_at FROM support_tickets) s ON ch.ticket_id = s.ticket_id
  WINDOW w AS (PARTITION BY ch.ticket_id ORDER BY ch.changed_at, ch.change_id)
),
stats AS (
  SELECT ticket_id,
         count(*) FILTER (WHERE p > 1 AND agent_id IS DISTINCT FROM prev_agent) AS handovers,
         count(*) FILTER (WHERE lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('open', 'pending')
           AND ((p > 1 AND lower(regexp_replace(prev, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) IN ('closed', 'resolved'))
                OR (snap_closed < changed_at AND (prev_at IS NULL OR prev_at < snap_closed)))) AS reopenings
  FROM pos GROUP BY ticket_id
)
SELECT c.agent_id, CAST(isoyear(c.created_at) AS INTEGER) AS iso_year, CAST(week(c.created_at) AS INTEGER) AS week,
       count(*) AS closed_tickets,
       count(*) FILTER (WHERE coalesce(st.handovers, 0) = 0 AND coalesce(st.reopenings, 0) = 0) AS first_contact,
       CAST((20000 * count(*) FILTER (WHERE coalesce(st.handovers, 0) = 0 AND coalesce(st.reopenings, 0) = 0) + count(*))
            // (2 * count(*)) AS DOUBLE) / 100 AS fcr_pct
FROM cur c LEFT JOIN stats st ON c.ticket_id = st.ticket_id
WHERE c.closed_at IS NOT NULL
GROUP BY 1, 2, 3

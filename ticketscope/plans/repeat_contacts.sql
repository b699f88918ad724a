SELECT ticket_id, member_id, prior_ticket_id, CAST(secs - prior_secs AS DOUBLE) / 60 AS gap_minutes
FROM (
  SELECT ticket_id, member_id, epoch_us(created_at) // 1000000 AS secs,
         lag(ticket_id) OVER w AS prior_ticket_id,
         lag(epoch_us(created_at) // 1000000) OVER w AS prior_secs
  FROM support_tickets WHERE member_id IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY created_at, ticket_id)
) s
WHERE prior_ticket_id IS NOT NULL AND secs - prior_secs <= 7 * 24 * 3600

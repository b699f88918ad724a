-- Tickets with resolution minutes (whole epoch seconds apart / 60) and the 60-minute SLA flag.
SELECT *, CAST(CASE WHEN resolution_time_min <= 60 THEN 1 ELSE 0 END AS INTEGER) AS sla_met
FROM (
  SELECT ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status,
         CAST(epoch_us(closed_at) // 1000000 - epoch_us(created_at) // 1000000 AS DOUBLE) / 60 AS resolution_time_min
  FROM support_tickets
) AS t

-- needs: ticket_resolution
SELECT open_before, tickets, CAST((20000 * met + tickets) // (2 * tickets) AS DOUBLE) / 100 AS sla_pct,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution
FROM (
  SELECT open_before, count(*) AS tickets, sum(sla_met) AS met, count(resolution_time_min) AS n_t,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t
  FROM (
    SELECT t.ticket_id, t.sla_met, t.resolution_time_min, count(o.ticket_id) AS open_before
    FROM ticket_resolution t
    LEFT JOIN support_tickets o ON o.agent_id = t.agent_id
      AND (o.created_at < t.created_at OR o.created_at = t.created_at AND o.ticket_id < t.ticket_id)
      AND (o.closed_at IS NULL OR o.closed_at > t.created_at)
    WHERE t.agent_id IS NOT NULL
    GROUP BY ALL
  ) loads GROUP BY open_before
) g

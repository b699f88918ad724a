-- needs: ticket_resolution
SELECT channel, priority, tickets, open_tickets,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution_min,
       CAST((20000 * met + tickets) // (2 * tickets) AS DOUBLE) / 100 AS sla_pct
FROM (
  SELECT lower(regexp_replace(channel, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS channel,
         lower(regexp_replace(priority, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS priority,
         count(*) AS tickets, count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met
  FROM ticket_resolution GROUP BY 1, 2
) g

-- needs: ticket_resolution
SELECT weekday, hour, tickets,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution_min,
       CAST((20000 * met + tickets) // (2 * tickets) AS DOUBLE) / 100 AS sla_pct
FROM (
  SELECT CAST(isodow(created_at) AS INTEGER) AS weekday, CAST(hour(created_at) AS INTEGER) AS hour,
         count(*) AS tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met
  FROM ticket_resolution GROUP BY 1, 2
) g
ORDER BY weekday, hour

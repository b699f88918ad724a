-- needs: dashboard_data
SELECT agent_id, total_tickets,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution,
       CAST((20000 * met + total_tickets) // (2 * total_tickets) AS DOUBLE) / 100 AS sla_compliance_pct,
       CASE WHEN n_r > 0 THEN CAST((200 * s_r + n_r) // (2 * n_r) AS DOUBLE) / 100 END AS avg_csat
FROM (
  SELECT agent_id, count(*) AS total_tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met, sum(csat_rating) AS s_r, count(csat_rating) AS n_r
  FROM dashboard_data GROUP BY agent_id
) g
ORDER BY total_tickets DESC, agent_id NULLS FIRST

-- needs: dashboard_data
SELECT agent_id, agent_name, team, location, week_num, total_tickets,
       CASE WHEN n_t > 0 THEN CAST(s_t AS DOUBLE) / CAST(60 * n_t AS DOUBLE) END AS avg_resolution_time,
       sla_met_count,
       CAST((20000 * sla_met_count + total_tickets) // (2 * total_tickets) AS DOUBLE) / 100 AS sla_compliance_pct,
       CASE WHEN n_r > 0 THEN CAST((200 * s_r + n_r) // (2 * n_r) AS DOUBLE) / 100 END AS avg_csat
FROM (
  SELECT agent_id, name AS agent_name, team, location, CAST(week(created_at) AS INTEGER) AS week_num,
         count(ticket_id) AS total_tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t,
         count(resolution_time_min) AS n_t,
         CAST(sum(sla_met) AS BIGINT) AS sla_met_count,
         sum(csat_rating) AS s_r, count(csat_rating) AS n_r
  FROM dashboard_data
  GROUP BY agent_id, name, team, location, week(created_at)
) g

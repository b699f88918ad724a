-- needs: dashboard_data
SELECT date, total_tickets,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution_time,
       CAST((20000 * met + total_tickets) // (2 * total_tickets) AS DOUBLE) / 100 AS sla_compliance_pct
FROM (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS total_tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met
  FROM dashboard_data GROUP BY CAST(created_at AS DATE)
) g
ORDER BY date

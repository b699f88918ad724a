-- needs: dashboard_data
SELECT team, iso_year, week, agent_id, tickets, sla_pct,
       CAST(rank() OVER (PARTITION BY team, iso_year, week ORDER BY sla_pct DESC) AS INTEGER) AS rank_in_team
FROM (
  SELECT team, CAST(isoyear(created_at) AS INTEGER) AS iso_year, CAST(week(created_at) AS INTEGER) AS week,
         agent_id, count(*) AS tickets,
         CAST((20000 * sum(sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
  FROM dashboard_data GROUP BY 1, 2, 3, 4
) g

-- needs: dashboard_data
SELECT team, CAST((20000 * sum(sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
FROM dashboard_data GROUP BY team

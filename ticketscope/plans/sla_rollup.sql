-- needs: dashboard_data
SELECT CASE grouping(team, location) WHEN 0 THEN 'team_location' WHEN 1 THEN 'team' ELSE 'all' END AS level,
       team, location, count(*) AS tickets, CAST(sum(sla_met) AS BIGINT) AS sla_met,
       CAST((20000 * sum(sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
FROM dashboard_data
GROUP BY ROLLUP (team, location)

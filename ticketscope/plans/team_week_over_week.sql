-- needs: dashboard_data
WITH weekly AS (
  SELECT team, CAST(date_trunc('week', created_at) AS DATE) AS week_start, count(*) AS tickets,
         CAST((20000 * sum(sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
  FROM dashboard_data GROUP BY 1, 2
)
SELECT w.team, CAST(isoyear(w.week_start) AS INTEGER) AS iso_year, CAST(week(w.week_start) AS INTEGER) AS week,
       w.tickets, w.sla_pct, p.sla_pct AS prev_sla_pct, w.sla_pct - p.sla_pct AS change_pct
FROM weekly w
LEFT JOIN weekly p ON w.team IS NOT DISTINCT FROM p.team AND p.week_start = w.week_start - INTERVAL 7 DAY

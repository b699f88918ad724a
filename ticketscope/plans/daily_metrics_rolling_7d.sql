-- needs: dashboard_data
SELECT d.date, CAST(sum(w.n) AS BIGINT) AS tickets_7d,
       CASE WHEN sum(w.n_t) > 0 THEN CAST(sign(sum(w.s_t)) * ((200 * abs(sum(w.s_t)) + 60 * sum(w.n_t)) // (120 * sum(w.n_t))) AS DOUBLE) / 100 END AS avg_resolution_7d,
       CAST((20000 * sum(w.met) + sum(w.n)) // (2 * sum(w.n)) AS DOUBLE) / 100 AS sla_pct_7d
FROM (SELECT DISTINCT CAST(created_at AS DATE) AS date FROM dashboard_data) d
JOIN (
  SELECT CAST(created_at AS DATE) AS date, count(*) AS n,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met
  FROM dashboard_data GROUP BY 1
) w ON w.date BETWEEN d.date - INTERVAL 6 DAY AND d.date
GROUP BY d.date
ORDER BY d.date

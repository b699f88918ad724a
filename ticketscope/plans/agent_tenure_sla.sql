-- needs: ticket_resolution
SELECT tenure_band, tickets,
       CASE WHEN n_t > 0 THEN CAST(sign(s_t) * ((200 * abs(s_t) + 60 * n_t) // (120 * n_t)) AS DOUBLE) / 100 END AS avg_resolution_min,
       CAST((20000 * met + tickets) // (2 * tickets) AS DOUBLE) / 100 AS sla_pct
FROM (
  SELECT CASE WHEN days IS NULL THEN NULL WHEN days < 0 THEN 'before_hire' WHEN days < 365 THEN '<1y'
              WHEN days < 1095 THEN '1-3y' ELSE '3y+' END AS tenure_band,
         count(*) AS tickets,
         sum(CAST(round(resolution_time_min * 60) AS BIGINT)) AS s_t, count(resolution_time_min) AS n_t,
         sum(sla_met) AS met
  FROM (
    SELECT r.*, date_diff('day', CAST(try_strptime(a.hire_date, '%Y-%m-%d') AS DATE), CAST(r.created_at AS DATE)) AS days
    FROM ticket_resolution r LEFT JOIN agents a ON r.agent_id = a.agent_id
  ) j
  GROUP BY 1
) g

-- needs: ticket_resolution
SELECT team, n AS closed_tickets,
       max(CASE WHEN rn = (50 * n + 99) // 100 THEN secs END) / 60 AS p50_min,
       max(CASE WHEN rn = (90 * n + 99) // 100 THEN secs END) / 60 AS p90_min,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN secs END) / 60 AS p99_min
FROM (
  SELECT a.team, CAST(round(r.resolution_time_min * 60) AS BIGINT) AS secs,
         count(*) OVER (PARTITION BY a.team) AS n,
         row_number() OVER (PARTITION BY a.team ORDER BY r.resolution_time_min) AS rn
  FROM ticket_resolution r LEFT JOIN agents a ON r.agent_id = a.agent_id
  WHERE r.resolution_time_min IS NOT NULL
) q
GROUP BY team, n

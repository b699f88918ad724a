-- needs: ticket_resolution
SELECT CAST(t.threshold_min AS INTEGER) AS threshold_min, count(*) AS tickets,
       count(*) FILTER (WHERE r.resolution_time_min <= t.threshold_min) AS met,
       CAST((20000 * count(*) FILTER (WHERE r.resolution_time_min <= t.threshold_min) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct
FROM ticket_resolution r
CROSS JOIN (VALUES (15), (30), (60), (120), (240), (480), (1440)) AS t(threshold_min)
GROUP BY t.threshold_min

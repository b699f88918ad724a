WITH t AS (
  SELECT a.team, CAST(s.created_at AS DATE) AS cd, CAST(s.closed_at AS DATE) AS xd
  FROM support_tickets s LEFT JOIN agents a ON s.agent_id = a.agent_id
), days AS (SELECT DISTINCT team, cd AS day FROM t)
SELECT d.team, d.day,
       (SELECT count(*) FROM t WHERE t.team IS NOT DISTINCT FROM d.team AND t.cd = d.day) AS created,
       (SELECT count(*) FROM t WHERE t.team IS NOT DISTINCT FROM d.team AND t.xd = d.day) AS closed,
       (SELECT count(*) FROM t WHERE t.team IS NOT DISTINCT FROM d.team AND t.cd <= d.day
                                 AND (t.xd IS NULL OR t.xd > d.day)) AS open_at_end,
       (SELECT count(*) FROM t WHERE t.team IS NOT DISTINCT FROM d.team AND t.cd < d.day
                                 AND (t.xd IS NULL OR t.xd > d.day)) AS waiting_over_day
FROM days d
ORDER BY d.team NULLS FIRST, d.day

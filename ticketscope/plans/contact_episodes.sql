WITH marked AS (
  SELECT *, coalesce(created_at > lag(created_at) OVER w + INTERVAL 168 HOURS, true) AS starts
  FROM support_tickets WHERE member_id IS NOT NULL
  WINDOW w AS (PARTITION BY member_id ORDER BY created_at, ticket_id)
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY member_id ORDER BY created_at, ticket_id ROWS UNBOUNDED PRECEDING) AS episode
  FROM marked
),
rated AS (
  SELECT n.member_id, n.episode, sum(s.csat_rating) AS s_r, count(s.csat_rating) AS n_r
  FROM numbered n JOIN survey_responses s ON s.ticket_id = n.ticket_id AND s.member_id = n.member_id GROUP BY 1, 2
)
SELECT first_ticket_id, e.member_id, tickets, open_tickets, agents, channels, started_at, settled_at,
       CASE WHEN n_r > 0 THEN CAST((200 * s_r + n_r) // (2 * n_r) AS DOUBLE) / 100 END AS avg_csat
FROM (
  SELECT max(ticket_id) FILTER (WHERE starts) AS first_ticket_id, member_id, episode, count(*) AS tickets,
         count(*) FILTER (WHERE closed_at IS NULL) AS open_tickets, count(DISTINCT agent_id) AS agents,
         count(DISTINCT lower(regexp_replace(channel, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'))) AS channels,
         min(created_at) AS started_at, CASE WHEN count(closed_at) = count(*) THEN max(closed_at) END AS settled_at
  FROM numbered GROUP BY member_id, episode
) e LEFT JOIN rated r ON r.member_id = e.member_id AND r.episode = e.episode

SELECT agent_id, count(*) AS open_tickets, min(created_at) AS oldest_created_at,
       count(*) FILTER (WHERE created_at < a.as_of - INTERVAL 24 HOUR) AS waiting_over_day
FROM support_tickets, (SELECT max(created_at) AS as_of FROM support_tickets) a
WHERE created_at <= a.as_of AND (closed_at IS NULL OR closed_at > a.as_of)
GROUP BY agent_id

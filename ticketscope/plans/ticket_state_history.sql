SELECT ticket_id, change_id, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, lead(changed_at) OVER w IS NULL AS is_current,
       status, agent_id, priority, closed_at
FROM (SELECT DISTINCT * FROM ticket_updates) u
WINDOW w AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)

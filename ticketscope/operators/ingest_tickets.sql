-- Valid tickets with labels in their listed spelling and ids trimmed.
SELECT ticket_id, created_at, closed_at,
       CASE ch WHEN 'phone' THEN 'Phone' WHEN 'email' THEN 'Email' WHEN 'chat' THEN 'Chat' WHEN 'branch' THEN 'Branch' END AS channel,
       regexp_replace(agent_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS agent_id,
       regexp_replace(member_id, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS member_id,
       CASE pr WHEN 'low' THEN 'Low' WHEN 'medium' THEN 'Medium' WHEN 'high' THEN 'High' WHEN 'urgent' THEN 'Urgent' END AS priority,
       CASE st WHEN 'open' THEN 'Open' WHEN 'closed' THEN 'Closed' WHEN 'resolved' THEN 'Resolved' END AS status
FROM (
  SELECT *, lower(regexp_replace(channel, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS ch,
            lower(regexp_replace(priority, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS pr,
            lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS st
  FROM support_tickets
) t
WHERE NOT coalesce(closed_at < created_at, false)
  AND (channel IS NULL OR ch IN ('phone', 'email', 'chat', 'branch'))
  AND (priority IS NULL OR pr IN ('low', 'medium', 'high', 'urgent'))
  AND (status IS NULL OR st IN ('open', 'closed', 'resolved'))

SELECT ticket_id, created_at, closed_at, channel, agent_id, member_id, priority, status,
       CASE WHEN closed_at < created_at THEN 'closed_before_created'
            WHEN channel IS NOT NULL AND ch NOT IN ('phone', 'email', 'chat', 'branch') THEN 'bad_channel'
            WHEN priority IS NOT NULL AND pr NOT IN ('low', 'medium', 'high', 'urgent') THEN 'bad_priority'
            WHEN status IS NOT NULL AND st NOT IN ('open', 'closed', 'resolved') THEN 'bad_status' END AS reason
FROM (
  SELECT *, lower(regexp_replace(channel, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS ch,
            lower(regexp_replace(priority, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS pr,
            lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS st
  FROM support_tickets
) t
WHERE reason IS NOT NULL

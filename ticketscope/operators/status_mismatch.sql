SELECT ticket_id, status, closed_at,
       CASE WHEN st = 'open' AND closed_at IS NOT NULL THEN 'open_with_close'
            WHEN st IN ('closed', 'resolved') AND closed_at IS NULL THEN 'closed_without_close' END AS kind
FROM (SELECT *, lower(regexp_replace(status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS st FROM support_tickets) t
WHERE kind IS NOT NULL

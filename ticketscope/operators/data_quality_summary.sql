WITH t AS (
  SELECT t.*, lower(regexp_replace(t.status, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')) AS st,
         t.agent_id IN (SELECT agent_id FROM agents) AS known_agent,
         t.member_id IN (SELECT member_id FROM members) AS known_member
  FROM support_tickets t
), tc AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE closed_at IS NULL) AS open,
         count(*) FILTER (WHERE closed_at < created_at) AS closed_before_created,
         count(*) FILTER (WHERE (st = 'open' AND closed_at IS NOT NULL) OR (st IN ('closed', 'resolved') AND closed_at IS NULL)) AS status_mismatch,
         count(*) FILTER (WHERE agent_id IS NULL) AS null_agent,
         count(*) FILTER (WHERE agent_id IS NOT NULL AND NOT known_agent) AS unknown_agent,
         count(*) FILTER (WHERE member_id IS NULL) AS null_member,
         count(*) FILTER (WHERE member_id IS NOT NULL AND NOT known_member) AS unknown_member
  FROM t
), mc AS (
  SELECT (SELECT count(*) FROM members) AS total,
         (SELECT count(*) FROM members) - (SELECT count(*) FROM (SELECT DISTINCT * FROM members) d) AS repeated_row
), sc AS (
  SELECT count(*) AS total,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM survey_responses) d) AS repeated_row,
         count(*) FILTER (WHERE tk.ticket_id IS NULL) AS orphan_ticket,
         count(*) FILTER (WHERE s.member_id IS NULL OR s.member_id IS DISTINCT FROM tk.member_id) AS member_mismatch,
         count(*) FILTER (WHERE s.csat_rating IS NOT NULL AND s.csat_rating NOT BETWEEN 1 AND 5) AS rating_out_of_range
  FROM survey_responses s LEFT JOIN support_tickets tk ON s.ticket_id = tk.ticket_id
)
SELECT 'support_tickets' AS table_name, c.check_name, CAST(tc.total AS BIGINT) AS total_rows, CAST(c.failing AS BIGINT) AS failing
FROM tc, LATERAL (VALUES ('open', tc.open), ('closed_before_created', tc.closed_before_created),
                         ('status_mismatch', tc.status_mismatch), ('null_agent', tc.null_agent),
                         ('unknown_agent', tc.unknown_agent), ('null_member', tc.null_member),
                         ('unknown_member', tc.unknown_member)) AS c(check_name, failing)
UNION ALL
SELECT 'members', 'repeated_row', CAST(total AS BIGINT), CAST(repeated_row AS BIGINT) FROM mc
UNION ALL
SELECT 'survey_responses', c.check_name, CAST(sc.total AS BIGINT), CAST(c.failing AS BIGINT)
FROM sc, LATERAL (VALUES ('repeated_row', sc.repeated_row), ('orphan_ticket', sc.orphan_ticket),
                         ('member_mismatch', sc.member_mismatch), ('rating_out_of_range', sc.rating_out_of_range)) AS c(check_name, failing)

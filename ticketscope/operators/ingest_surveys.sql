SELECT ticket_id, member_id, csat_rating,
       CASE WHEN c <> '' THEN c END AS comments, submitted_at
FROM (
  SELECT *, regexp_replace(comments, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS c
  FROM (SELECT DISTINCT ticket_id, member_id, csat_rating, comments, submitted_at FROM survey_responses) d
  WHERE csat_rating IS NULL OR csat_rating BETWEEN 1 AND 5
) s

SELECT phrase, count(*) AS responses,
       CASE WHEN count(csat_rating) > 0 THEN CAST((200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) AS DOUBLE) / 100 END AS avg_rating
FROM (
  SELECT lower(regexp_replace(regexp_replace(comments, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'),
                              '[\s\x{0B}\x{85}\p{Z}]+', ' ', 'g')) AS phrase, csat_rating
  FROM survey_responses WHERE comments IS NOT NULL
) p
WHERE phrase <> ''
GROUP BY phrase
ORDER BY responses DESC, phrase

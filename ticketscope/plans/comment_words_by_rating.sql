WITH rated AS (
  SELECT row_number() OVER () AS id, comments, CAST(csat_rating <= 2 AS BIGINT) AS bad
  FROM (SELECT DISTINCT * FROM survey_responses WHERE comments IS NOT NULL AND csat_rating BETWEEN 1 AND 5) s
),
words AS (
  SELECT DISTINCT id, bad, lower(w) AS word
  FROM (SELECT id, bad, unnest(regexp_extract_all(comments, '[\p{L}\p{M}\p{Nd}]+')) AS w FROM rated) x
  WHERE regexp_matches(w, '\p{L}')
),
counts AS (SELECT word, count(*) AS responses, CAST(sum(bad) AS BIGINT) AS unhappy FROM words GROUP BY word)
SELECT word, responses, unhappy,
       ln(((unhappy + 0.5::DOUBLE) / (responses - unhappy + 0.5::DOUBLE))
          / ((u - unhappy + 0.5::DOUBLE) / (r - responses - u + unhappy + 0.5::DOUBLE))) AS log_odds
FROM counts, (SELECT count(*) AS r, sum(bad) AS u FROM rated) t

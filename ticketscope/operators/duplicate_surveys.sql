SELECT ticket_id, count(*) AS responses,
       count(DISTINCT (ticket_id, member_id, csat_rating, comments, submitted_at)) AS distinct_responses,
       min(csat_rating) AS min_rating, max(csat_rating) AS max_rating,
       min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM survey_responses
GROUP BY ticket_id
HAVING count(*) > 1

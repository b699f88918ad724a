-- needs: dashboard_data
SELECT location, gender, count(*) AS ticket_count, count(csat_rating) AS response_count,
       CASE WHEN count(csat_rating) > 0 THEN CAST((200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) AS DOUBLE) / 100 END AS avg_csat
FROM dashboard_data GROUP BY location, gender

-- needs: dashboard_data
SELECT team, CAST(week(created_at) AS INTEGER) AS week, count(*) AS ticket_count,
       CASE WHEN count(csat_rating) > 0 THEN CAST((200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) AS DOUBLE) / 100 END AS avg_csat
FROM dashboard_data
GROUP BY team, week(created_at)
ORDER BY team NULLS FIRST, week

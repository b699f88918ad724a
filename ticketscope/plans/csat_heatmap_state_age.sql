-- needs: dashboard_data
SELECT state, age_band, count(*) AS ticket_count, count(csat_rating) AS response_count,
       CASE WHEN count(csat_rating) > 0 THEN CAST((200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) AS DOUBLE) / 100 END AS avg_csat
FROM (
  SELECT state, csat_rating,
         CASE WHEN age IS NULL THEN NULL WHEN age < 30 THEN '<30' WHEN age < 45 THEN '30-44'
              WHEN age < 60 THEN '45-59' ELSE '60+' END AS age_band
  FROM dashboard_data
) d
GROUP BY state, age_band

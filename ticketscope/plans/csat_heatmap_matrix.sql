-- needs: dashboard_data
SELECT location,
       CASE WHEN count(csat_rating) FILTER (WHERE g = 'Female') > 0 THEN CAST((200 * sum(csat_rating) FILTER (WHERE g = 'Female') + count(csat_rating) FILTER (WHERE g = 'Female')) // (2 * count(csat_rating) FILTER (WHERE g = 'Female')) AS DOUBLE) / 100 END AS "Female",
       CASE WHEN count(csat_rating) FILTER (WHERE g = 'Male') > 0 THEN CAST((200 * sum(csat_rating) FILTER (WHERE g = 'Male') + count(csat_rating) FILTER (WHERE g = 'Male')) // (2 * count(csat_rating) FILTER (WHERE g = 'Male')) AS DOUBLE) / 100 END AS "Male",
       CASE WHEN count(csat_rating) FILTER (WHERE g = 'Non-binary') > 0 THEN CAST((200 * sum(csat_rating) FILTER (WHERE g = 'Non-binary') + count(csat_rating) FILTER (WHERE g = 'Non-binary')) // (2 * count(csat_rating) FILTER (WHERE g = 'Non-binary')) AS DOUBLE) / 100 END AS "Non-binary",
       CASE WHEN count(csat_rating) FILTER (WHERE g = 'Other') > 0 THEN CAST((200 * sum(csat_rating) FILTER (WHERE g = 'Other') + count(csat_rating) FILTER (WHERE g = 'Other')) // (2 * count(csat_rating) FILTER (WHERE g = 'Other')) AS DOUBLE) / 100 END AS "Other"
FROM (SELECT location, csat_rating, CASE
          WHEN lower(trim(gender)) IN ('f', 'female') THEN 'Female'
          WHEN lower(trim(gender)) IN ('m', 'male') THEN 'Male'
          WHEN lower(trim(gender)) = 'non-binary' THEN 'Non-binary'
          ELSE 'Other' END AS g
      FROM dashboard_data)
GROUP BY location

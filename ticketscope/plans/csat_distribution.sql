-- needs: dashboard_data
SELECT team, csat_rating, responses,
       CAST((20000 * responses + sum(responses) OVER (PARTITION BY team)) // (2 * sum(responses) OVER (PARTITION BY team)) AS DOUBLE) / 100 AS share_pct
FROM (SELECT team, csat_rating, count(*) AS responses FROM dashboard_data
      WHERE csat_rating IS NOT NULL GROUP BY team, csat_rating) g
ORDER BY team NULLS FIRST, csat_rating

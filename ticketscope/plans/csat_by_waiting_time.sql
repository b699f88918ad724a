-- needs: dashboard_data
-- The best falling curve at i is the least, over starts a <= i, of the greatest mean of a stretch from a to b >= i.
WITH per_minute AS (
  SELECT CAST(ceil(resolution_time_min) AS BIGINT) AS minutes, count(*) AS n, CAST(sum(csat_rating) AS BIGINT) AS s
  FROM dashboard_data WHERE csat_rating BETWEEN 1 AND 5 AND resolution_time_min >= 0 GROUP BY 1
),
summed AS (SELECT minutes, n, s, sum(n) OVER w AS cn, sum(s) OVER w AS cs FROM per_minute WINDOW w AS (ORDER BY minutes)),
stretches AS (
  SELECT a.minutes AS a, b.minutes AS i,
         max(CAST(b.cs - a.cs + a.s AS DOUBLE) / CAST(b.cn - a.cn + a.n AS DOUBLE)) OVER (PARTITION BY a.minutes ORDER BY b.minutes DESC) AS best
  FROM summed a JOIN summed b ON b.minutes >= a.minutes
),
fitted AS (SELECT i, min(best) AS fitted_csat FROM stretches GROUP BY i)
SELECT minutes, n AS responses, CAST((200 * s + n) // (2 * n) AS DOUBLE) / 100 AS avg_csat, fitted_csat
FROM per_minute JOIN fitted ON i = minutes
ORDER BY minutes

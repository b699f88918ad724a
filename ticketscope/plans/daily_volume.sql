-- needs: dashboard_data
SELECT CAST(created_at AS DATE) AS day, count(*) AS tickets
FROM dashboard_data GROUP BY 1 ORDER BY day

-- needs: dashboard_data
SELECT * FROM dashboard_data ORDER BY ticket_id LIMIT 100

-- needs: dashboard_data
SELECT * FROM dashboard_data

-- needs: agent_weekly_summary
SELECT * FROM agent_weekly_summary

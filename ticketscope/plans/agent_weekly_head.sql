-- needs: agent_weekly_summary
SELECT * FROM agent_weekly_summary ORDER BY week_num, agent_id NULLS FIRST LIMIT 10

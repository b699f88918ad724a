-- needs: dashboard_data
SELECT CAST(created_at AS DATE) AS date, agent_id, name AS agent_name, team, location, gender,
       count(*) AS tickets, count(resolution_time_min) AS timed,
       CAST(coalesce(sum(CAST(round(resolution_time_min * 60) AS BIGINT)), 0) AS BIGINT) AS resolution_seconds,
       CAST(sum(sla_met) AS BIGINT) AS sla_met, count(csat_rating) AS responses,
       CAST(coalesce(sum(csat_rating), 0) AS BIGINT) AS rating_sum
FROM dashboard_data GROUP BY ALL

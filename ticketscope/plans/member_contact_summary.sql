-- needs: dashboard_data
SELECT member_id, count(DISTINCT ticket_id) AS tickets,
       CAST((20000 * sum(sla_met) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS sla_pct,
       CASE WHEN count(csat_rating) > 0 THEN CAST((200 * sum(csat_rating) + count(csat_rating)) // (2 * count(csat_rating)) AS DOUBLE) / 100 END AS avg_csat,
       min(created_at) AS first_contact, max(created_at) AS last_contact
FROM dashboard_data WHERE member_id IS NOT NULL GROUP BY member_id

-- needs: ticket_resolution
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS tickets, CAST(sum(sla_met) AS BIGINT) AS sla_met,
       count(*) FILTER (WHERE closed_at IS NULL) AS open
FROM ticket_resolution
GROUP BY 1, 2

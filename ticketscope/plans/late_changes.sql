WITH changes AS (SELECT DISTINCT change_id, ticket_id, changed_at FROM ticket_updates),
came AS (
  SELECT d.delivery_id, d.change_id, c.ticket_id, c.changed_at, d.delivered_at,
         row_number() OVER (PARTITION BY d.change_id ORDER BY d.delivered_at, d.delivery_id) AS nth
  FROM update_deliveries d JOIN changes c ON d.change_id = c.change_id
)
SELECT delivery_id, change_id, ticket_id, changed_at, delivered_at,
       CAST(epoch_us(delivered_at) // 1000000 - epoch_us(changed_at) // 1000000 AS DOUBLE) / 60 AS delay_min,
       nth > 1 AS redelivery
FROM came late
WHERE EXISTS (
  SELECT 1 FROM came newer
  WHERE newer.ticket_id = late.ticket_id
    AND (newer.delivered_at < late.delivered_at OR newer.delivered_at = late.delivered_at AND newer.delivery_id < late.delivery_id)
    AND (newer.changed_at > late.changed_at OR newer.changed_at = late.changed_at AND newer.change_id > late.change_id))

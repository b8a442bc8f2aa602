WITH sel AS (
  SELECT l.inventory_lot_id
  FROM inventory_lots l
  JOIN categories c ON c.category_id = l.category_id
  JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
  JOIN locations loc ON loc.location_id = l.current_location_id
  LEFT JOIN store_events e ON e.event_id = l.event_id
  WHERE l.status = 'active'
    AND (lower(l.bin_number) LIKE '%ar%' OR lower(c.category_name) LIKE '%ar%'
         OR lower(p.purpose_name) LIKE '%ar%' OR lower(COALESCE(e.event_name, '')) LIKE '%ar%')
),
dest AS (SELECT MIN(location_name) AS name FROM locations WHERE location_id = 1)
SELECT l.inventory_lot_id, l.bin_number, l.category_id, l.storage_purpose_id,
       CASE WHEN s.inventory_lot_id IS NOT NULL THEN 1 ELSE l.current_location_id END AS current_location_id,
       CASE WHEN s.inventory_lot_id IS NOT NULL THEN (CASE WHEN (SELECT name FROM dest) = 'Warehouse' THEN 'B' END)
            ELSE l.warehouse_zone END AS warehouse_zone,
       l.event_id, l.quantity_on_hand, l.status, l.date_added,
       CASE WHEN s.inventory_lot_id IS NOT NULL THEN TIMESTAMP '2024-06-01 00:00:00' ELSE l.updated_at END AS updated_at
FROM inventory_lots l LEFT JOIN sel s ON s.inventory_lot_id = l.inventory_lot_id

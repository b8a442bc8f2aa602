WITH bins AS (
  SELECT l.event_id, l.current_location_id AS location_id, p.location_name, l.warehouse_zone, l.inventory_lot_id
  FROM inventory_lots l LEFT JOIN locations p ON p.location_id = l.current_location_id
  WHERE l.status = 'active'
)
SELECT e.event_id, e.event_name, e.start_date, b.location_id, b.location_name, b.warehouse_zone,
       count(b.inventory_lot_id) AS bins,
       (SELECT count(*) FROM bins o WHERE o.event_id = e.event_id AND o.location_name IS DISTINCT FROM 'Warehouse') AS outside_warehouse
FROM store_events e LEFT JOIN bins b ON b.event_id = e.event_id
WHERE e.is_active AND e.start_date >= DATE '2024-06-01'
GROUP BY ALL

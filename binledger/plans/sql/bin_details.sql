SELECT l.inventory_lot_id, l.bin_number, c.category_name, p.purpose_name, loc.location_name,
       l.warehouse_zone, e.event_name, l.status, l.date_added
FROM inventory_lots l
JOIN categories c ON c.category_id = l.category_id
JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
JOIN locations loc ON loc.location_id = l.current_location_id
LEFT JOIN store_events e ON e.event_id = l.event_id

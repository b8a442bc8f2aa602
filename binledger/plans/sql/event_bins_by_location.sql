SELECT l.event_id, e.event_name, l.current_location_id AS location_id, loc.location_name,
       COALESCE(l.warehouse_zone, '') AS warehouse_zone, CAST(COUNT(*) AS BIGINT) AS bins
FROM inventory_lots l
JOIN store_events e ON e.event_id = l.event_id
LEFT JOIN locations loc ON loc.location_id = l.current_location_id
WHERE l.status = 'active'
GROUP BY l.event_id, e.event_name, l.current_location_id, loc.location_name, l.warehouse_zone

SELECT e.event_id, e.event_name FROM store_events e
WHERE e.is_active AND NOT EXISTS (
  SELECT 1 FROM inventory_lots l WHERE l.event_id = e.event_id AND l.status = 'active')

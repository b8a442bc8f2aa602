SELECT l.inventory_lot_id,
       CASE WHEN COALESCE(p.purpose_name = 'Event', FALSE) AND l.event_id IS NULL THEN 'event_purpose_without_event'
            ELSE 'event_without_event_purpose' END AS issue
FROM inventory_lots l LEFT JOIN storage_purposes p ON p.storage_purpose_id = l.storage_purpose_id
WHERE l.status = 'active'
  AND ((COALESCE(p.purpose_name = 'Event', FALSE) AND l.event_id IS NULL)
       OR (NOT COALESCE(p.purpose_name = 'Event', FALSE) AND l.event_id IS NOT NULL))

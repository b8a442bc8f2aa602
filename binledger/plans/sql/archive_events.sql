SELECT a.request_id, a.event_id,
       CAST((SELECT COUNT(*) FROM inventory_lots l WHERE l.event_id = a.event_id AND l.status = 'active') AS BIGINT) AS active_bin_count,
       CASE WHEN a.event_id NOT IN (SELECT event_id FROM store_events) THEN 'unknown'
            WHEN (SELECT COUNT(*) FROM inventory_lots l WHERE l.event_id = a.event_id AND l.status = 'active') > 0 THEN 'refused'
            ELSE 'archived' END AS outcome,
       CASE WHEN a.event_id IN (SELECT event_id FROM store_events)
             AND (SELECT COUNT(*) FROM inventory_lots l WHERE l.event_id = a.event_id AND l.status = 'active') > 0
            THEN 'This event cannot be archived because it still has active bins assigned.' END AS message
FROM archive_requests a

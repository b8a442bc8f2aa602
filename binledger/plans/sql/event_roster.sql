SELECT e.event_id, e.event_name, e.start_date, e.end_date, e.is_active,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS bins_assigned
FROM store_events e
LEFT JOIN inventory_lots l ON l.event_id = e.event_id AND l.status = 'active'
GROUP BY ALL

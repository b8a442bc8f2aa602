SELECT e.event_id, e.event_name,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS bin_count
FROM store_events e
LEFT JOIN inventory_lots l ON l.event_id = e.event_id AND l.status = 'active'
GROUP BY ALL

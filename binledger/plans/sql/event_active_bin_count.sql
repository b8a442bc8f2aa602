SELECT a.event_id, CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS active_bin_count
FROM (SELECT DISTINCT event_id FROM archive_requests) a
LEFT JOIN inventory_lots l ON l.event_id = a.event_id AND l.status = 'active'
GROUP BY a.event_id

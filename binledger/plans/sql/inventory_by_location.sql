SELECT loc.location_id, loc.location_name,
       COALESCE(l.warehouse_zone, '') AS warehouse_zone,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS bin_count
FROM locations loc
LEFT JOIN inventory_lots l ON l.current_location_id = loc.location_id AND l.status = 'active'
GROUP BY loc.location_id, loc.location_name, l.warehouse_zone

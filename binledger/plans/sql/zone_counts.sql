SELECT z.warehouse_zone,
       CAST(COUNT(l.inventory_lot_id) AS BIGINT) AS total,
       CAST(35 AS INTEGER) AS capacity
FROM (VALUES ('A'), ('B'), ('C'), ('D'), ('E')) z(warehouse_zone)
LEFT JOIN (
  SELECT l.* FROM inventory_lots l
  JOIN locations loc ON loc.location_id = l.current_location_id
  WHERE l.status = 'active' AND loc.location_name = 'Warehouse'
) l ON l.warehouse_zone = z.warehouse_zone
GROUP BY z.warehouse_zone

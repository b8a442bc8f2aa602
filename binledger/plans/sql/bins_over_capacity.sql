SELECT * FROM (
  SELECT warehouse_zone, inventory_lot_id, bin_number, updated_at,
         row_number() OVER (PARTITION BY warehouse_zone ORDER BY updated_at, inventory_lot_id) AS position,
         count(*) OVER (PARTITION BY warehouse_zone) AS total, 35 AS capacity
  FROM inventory_lots
  WHERE status = 'active' AND warehouse_zone IN ('A', 'B', 'C', 'D', 'E')
    AND current_location_id IN (SELECT location_id FROM locations WHERE location_name = 'Warehouse')
)
WHERE position > capacity

WITH 
c AS (
  SELECT DISTINCT b.*, loc.location_name AS dest_name, loc.location_id AS dest_id
  FROM bin_commands b
  LEFT JOIN (SELECT location_id, MIN(location_name) AS location_name FROM locations GROUP BY 1) loc
    ON loc.location_id = b.to_location_id
),
k AS (
  SELECT c.*,
    CASE WHEN c.action IS NULL OR c.action NOT IN ('move', 'deplete', 'delete')
              OR (c.action = 'move' AND c.to_location_id IS NULL) THEN 'ignored'
         WHEN c.action = 'move' AND (c.dest_id IS NULL OR (c.dest_name = 'Warehouse'
              AND upper(regexp_replace(COALESCE(c.warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) NOT IN ('A', 'B', 'C', 'D', 'E'))) THEN 'rejected'
         WHEN c.inventory_lot_id NOT IN (SELECT inventory_lot_id FROM inventory_lots) THEN 'unknown_lot'
         ELSE 'applied' END AS outcome,
    CASE WHEN c.dest_name = 'Warehouse' THEN upper(regexp_replace(COALESCE(c.warehouse_zone, ''), '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) END AS new_zone
  FROM c
)
SELECT request_id, inventory_lot_id, outcome,
       CASE WHEN outcome = 'rejected' AND dest_id IS NOT NULL THEN 'Warehouse zone is required when moving into Warehouse.' END AS message
FROM k
